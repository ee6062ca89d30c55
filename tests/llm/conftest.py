"""Fixtures for the corpus tests."""

import pytest


@pytest.fixture
def corpus(frame):
    """Build a documents DataFrame from ``(doc_id, text)`` tuples."""
    return lambda *rows: frame("doc_id long, text string", *rows)


@pytest.fixture
def jvm_only(spark, monkeypatch):
    """Fail the test if any executed plan, including intermediate ones, has a Python operator."""
    dataframe_cls = type(spark.range(0))

    def with_plan_check(action):
        def wrapper(df, *args, **kwargs):
            plan = df._jdf.queryExecution().optimizedPlan().toString()
            assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
            return action(df, *args, **kwargs)

        return wrapper

    for name in ("collect", "checkpoint", "count"):
        monkeypatch.setattr(
            dataframe_cls, name, with_plan_check(getattr(dataframe_cls, name))
        )
