import re
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrameWriter


@pytest.fixture(params=["broadcast", "shuffled"])
def either_plan(request: pytest.FixtureRequest) -> None:
    """Run a test with both broadcast joins (small corpus) and shuffle joins (large corpus)."""
    if request.param == "shuffled":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def without_python(monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Fail a test if it writes no table, or if any write plan has a Python UDF, Cartesian product or nested loop join."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(
        writer: DataFrameWriter, *args: str, **kwargs: str
    ) -> None:
        plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    yield
    assert plans and not re.search(
        "EvalPython|InPandas|InArrow|Cartesian|NestedLoop", "".join(plans)
    )
