"""The source profile equals a plain pandas profile of the same tables."""

import pandas as pd

from ridelake import jobs
from ridelake.specs import ENTITIES, ENTITY_COLUMNS
from tests.conftest import data_dir


def brute_force(folder):
    rows = []
    for entity in ENTITIES:
        df = pd.read_parquet(f"{folder}/{entity}.parquet")
        n = len(df)
        repeated = n - len(df.drop_duplicates())
        for c in ENTITY_COLUMNS[entity]:
            v = df[c.name].dropna()
            lengths = v.map(len)
            rows.append((
                entity, c.name, n, repeated, int(df[c.name].isna().sum()), int(v.nunique()),
                int(lengths.min()) if len(v) else None, int(lengths.max()) if len(v) else None,
                int((v.str.startswith(" ") | v.str.endswith(" ")).sum()),
            ))
    return sorted(rows)


def test_profile_matches_pandas(spark):
    for scale in ("sf0.01", "odd"):
        folder = data_dir(scale)
        got = sorted(tuple(r) for r in jobs.source_profile(spark, folder).collect())
        assert got == brute_force(folder)
