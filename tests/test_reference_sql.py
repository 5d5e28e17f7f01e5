"""Every job with reference SQL returns the same rows as the SQL.

The SQL runs in DuckDB over the same source tables; rows are compared as
multisets, with doubles compared to 6 places. Both the smallest sample and
the odd sample (nulls, repeated rows, repeated keys) are checked.
"""

from __future__ import annotations

import pytest

from compare import diff, duck_rows
from farelens.plans import jobs, reference_sql, stages

# Jobs that store their layers are in ``stages``, all others in ``jobs``.
def job_for(name):
    return getattr(stages, f"{name}_job", None) or getattr(jobs, f"{name}_job")


@pytest.mark.parametrize("name", sorted(reference_sql.ALL))
@pytest.mark.parametrize("sample", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, name, sample):
    data_dir = request.getfixturevalue(sample)
    df = job_for(name)(spark, data_dir)
    got = [tuple(r) for r in df.collect()]
    cols, want = duck_rows(data_dir, reference_sql.ALL[name])
    assert df.columns == cols
    only_spark, only_sql = diff(got, want)
    assert not only_spark and not only_sql, (list(only_spark)[:3], list(only_sql)[:3])
