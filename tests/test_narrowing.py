"""The narrowed copy of the inputs against a recomputation with numpy."""

from __future__ import annotations

import numpy as np
import pytest

from liftkit.plans import profile_jobs
from liftkit.sources import tables
from liftkit.sources.schemas import SCHEMAS

NUMPY_TYPES = {"byte": np.int8, "short": np.int16, "int": np.int32, "long": np.int64, "float": np.float32, "double": np.float64}


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_copies_and_changed_values(spark, scratch, folder, request):
    source = request.getfixturevalue(folder)
    report = {(r["table_name"], r["column_name"]): r for r in profile_jobs.narrowed_input_tables(spark, source, f"{scratch}/narrowed").collect()}
    plan = {(r["table_name"], r["column_name"]): r["narrow_type"] for r in profile_jobs.input_narrowing_report(spark, source).collect()}
    assert {key: r["stored_type"] for key, r in report.items()} == plan
    for name in SCHEMAS:
        before = tables.read_table(spark, source, name)
        after = spark.read.parquet(tables.table_path(f"{scratch}/narrowed", name))
        assert after.columns == before.columns and after.count() == before.count()
        for column in (c for t, c in report if t == name):
            row = report[name, column]
            values = [r[0] for r in before.select(column).collect()]
            known = np.array([v for v in values if v is not None])
            changed = np.count_nonzero((known.astype(NUMPY_TYPES[row["stored_type"]]) != known) & (known == known))
            assert (row["rows"], row["nulls"], row["changed_values"]) == (len(values), len(values) - len(known), changed)
    with pytest.raises(Exception, match="(?i)exists"):
        profile_jobs.narrowed_input_tables(spark, source, f"{scratch}/narrowed")
