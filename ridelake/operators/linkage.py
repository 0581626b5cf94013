"""Record linkage: the same people in two systems that share no id.

Two people can agree on birthday, name and address, and agreement on two of them is a match.
Names and addresses agree if they are a few edits apart, which no join can test for all pairs.  But if
a text is cut into one part more than there may be edits, at least one part is untouched and stands in the
other text within so many places.  So candidates share such a part of one text, and also the
birthday or a part of the other text; only these are compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.parse import iso_date

NAME_EDITS, ADDRESS_EDITS = 2, 1


def letters_and_digits(text: str | Column) -> Column:
    """A text without case, accents, white space and punctuation; NULL if nothing is left."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    decomposed = F.reflect(F.lit("com.ibm.icu.text.Normalizer"), F.lit("decompose"), text, F.lit(False))
    return F.nullif(F.lower(F.regexp_replace(decomposed, r"[^\p{L}\p{N}]", "")), F.lit(""))


def parts(text: str, edits: int) -> Column:
    """Hashes of the ``edits`` + 1 parts that a text is cut into, each with its number and the text's length."""
    return F.expr(
        f"transform(sequence(0, {edits}), i -> xxhash64(length({text}), i, substring({text}, length({text}) * i div {edits + 1} + 1,"
        f" length({text}) * (i + 1) div {edits + 1} - length({text}) * i div {edits + 1})))"
    )


def possible_parts(text: str, edits: int) -> Column:
    """Hashes of the parts of which a text at most ``edits`` edits away shares one with this one.

    Some untouched part has exactly as many edits before it as parts.  So part ``i`` (from 0) has moved by ``i`` places at
    most, and counted from the end of the texts by ``edits`` - ``i`` at most.
    """
    moved = f"greatest(-i, length({text}) - n - {edits} + i), least(i, length({text}) - n + {edits} - i)"
    return F.expr(
        f"array_distinct(flatten(transform(sequence(greatest(1, length({text}) - {edits}), length({text}) + {edits}), n -> flatten("
        f"transform(sequence(0, {edits}), i -> transform(sequence({moved}), by -> xxhash64(n, i, substring({text},"
        f" n * i div {edits + 1} + by + 1, n * (i + 1) div {edits + 1} - n * i div {edits + 1}))))))))"
    )


def people(df: DataFrame, key: str) -> DataFrame:
    """(key, born, name, address) in comparable form, each combination once."""
    name = letters_and_digits(F.concat(F.coalesce("first", F.lit("")), F.coalesce("last", F.lit(""))))
    return df.select(key, iso_date("birthday").alias("born"), name.alias("name"), letters_and_digits("address").alias("address")).distinct()


def riders_registered_twice(riders: DataFrame, kiosk: DataFrame) -> DataFrame:
    """Pairs of a kiosk account and a rider that agree on at least two of birthday, name and address.

    An empty or unreadable side never agrees.  ``agreements`` is the most that any rows of the two ids agree on.
    """
    ours = people(riders, "rider_id").select("rider_id", F.struct("born", "name", "address").alias("r"))
    theirs = people(kiosk, "kiosk_account_id").select("kiosk_account_id", F.struct("born", "name", "address").alias("k"))
    names = parts("r.name", NAME_EDITS), possible_parts("k.name", NAME_EDITS)
    addresses = parts("r.address", ADDRESS_EDITS), possible_parts("k.address", ADDRESS_EDITS)
    births = F.array("r.born"), F.array("k.born")

    def close(column: str, edits: int) -> Column:
        return F.coalesce(F.levenshtein(F.col(f"r.{column}"), F.col(f"k.{column}"), edits) >= 0, F.lit(False)).cast("int")

    agreed = F.coalesce(F.col("r.born") == F.col("k.born"), F.lit(False)).cast("int") + close("name", NAME_EDITS) + close("address", ADDRESS_EDITS)

    def matches(one: tuple[Column, Column], other: tuple[Column, Column]) -> DataFrame:
        sides = []
        for df, a, b in ((ours, one[0], other[0]), (theirs, one[1], other[1])):
            df = df.withColumn("a", F.explode(a))
            sides.append(df.withColumn("b", F.explode(b)))
        # An account has over a hundred pairs of parts, so its side is far larger than its table and must not be broadcast.
        pairs = sides[0].join(sides[1].hint("merge"), ["a", "b"])
        return pairs.select("kiosk_account_id", "rider_id", agreed.alias("agreements")).where("agreements >= 2")

    found = reduce(DataFrame.unionByName, [matches(births, names), matches(births, addresses), matches(addresses, names)])
    return found.groupBy("kiosk_account_id", "rider_id").agg(F.max("agreements").alias("agreements"))
