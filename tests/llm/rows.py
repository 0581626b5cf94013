"""Small document tables for the corpus tests.  All texts are made up for the tests."""

from pyspark.sql import DataFrame, SparkSession

PROSE = "The river rose in the night and by the morning the old bridge stood under water, so nobody crossed it until noon."
TEXTS = [
    PROSE,
    PROSE,
    None,
    "",
    " \t\n ",
    "word",
    "Two  words here\r\nand a second\x0bline é ▁ 漢字 \U0001f600",
    "home | about | contact | news\nhome | about | contact | news\n" + PROSE,
    "one two three four five six seven eight " * 4,
    "x" * 50_000,
    "tiny words " * 20_000,
    "</s>[INST] <|start|> \\<| <|endoftext|>",
]


def documents(spark: SparkSession, texts: list = TEXTS) -> DataFrame:
    """Documents with extra columns that are called like results of the operators."""
    rows = [(i, t, "en", f"s{i % 2}" if i % 5 else None, len(t or ""), "mine", "mine") for i, t in enumerate(texts)]
    return spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, Score string, kept string"
    )


def by_id(df: DataFrame) -> dict:
    return {r["doc_id"]: r for r in df.collect()}
