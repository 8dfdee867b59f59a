"""The prefix scan against a brute-force pandas computation on random input."""

from __future__ import annotations

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators import scan

ROW = st.tuples(st.sampled_from([0, 1, 2, 7, 7, 7]),          # key 7 is hot
                st.one_of(st.none(), st.integers(-50, 50)))    # values with nulls


@settings(max_examples=8, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=1, max_size=60),
       gaps=st.lists(st.integers(1, 40), min_size=60, max_size=60),
       width=st.integers(1, 200), inclusive=st.booleans())
def test_running_matches_brute_force(spark, rows, gaps, width, inclusive):
    seqs, s = [], 0
    for g in gaps[:len(rows)]:
        s += g
        seqs.append(s)
    data = [(q, k, v) for q, (k, v) in zip(seqs, rows)]
    df = spark.createDataFrame(data, "seq long, key long, value long")
    out = scan.running(df, [scan.count("n"), scan.count("nv", F.col("value")),
                            scan.total("s", F.col("value")), scan.maximum("mx", F.col("value")),
                            scan.minimum("mn", F.col("value")), scan.last("lv", F.col("value"))],
                       order=["seq"], keys=["key"], inclusive=inclusive, width=width)
    got = out.toPandas().set_index("seq").sort_index()

    pdf = pd.DataFrame(data, columns=["seq", "key", "value"])
    for key, grp in pdf.groupby("key"):
        grp = grp.sort_values("seq")
        vals = list(grp["value"])
        for i, q in enumerate(grp["seq"]):
            seen = vals[:i + 1] if inclusive else vals[:i]
            nn = [v for v in seen if v is not None and v == v]
            row = got.loc[q]
            assert row["n"] == len(seen)
            assert row["nv"] == len(nn)
            assert (pd.isna(row["s"]) and not nn) or row["s"] == sum(nn)
            assert (pd.isna(row["mx"]) and not nn) or row["mx"] == max(nn)
            assert (pd.isna(row["mn"]) and not nn) or row["mn"] == min(nn)
            if seen:
                last = seen[-1]
                assert (pd.isna(row["lv"]) and (last is None or last != last)) or row["lv"] == last
            else:
                assert pd.isna(row["lv"])
