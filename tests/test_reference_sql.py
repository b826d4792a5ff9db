"""Every job with reference SQL returns exactly the reference rows."""

import pytest

from compare import diff, duckdb_rows
from conftest import DATA_DIR
from fareline import jobs
from fareline import reference_sql as ref

NAMES = sorted(n[:-4].lower() for n in dir(ref) if n.endswith("_SQL"))
FOLDERS = ("sf0.001", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference(spark, name, folder):
    path = f"{DATA_DIR}/{folder}"
    df = getattr(jobs, name)(spark, path)
    cols, expected = duckdb_rows(path, getattr(ref, name.upper() + "_SQL"))
    assert df.columns == cols
    problem = diff([tuple(r) for r in df.collect()], expected)
    assert not problem, problem
