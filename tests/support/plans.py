"""Helpers for inspecting Spark query plans."""

from contextlib import contextmanager


@contextmanager
def without_broadcasts(spark):
    """Temporarily disable automatic broadcast joins so that joins are planned as for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def spy_on(monkeypatch, target, name):
    """Patch a function or method and return a list that records each call's positional arguments."""
    calls, original = [], getattr(target, name)

    def wrapper(*args, **kwargs):
        calls.append(args)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)
    return calls


def get_plan_nodes(df):
    """Return the physical plan's nodes in pre-order (parents before children)."""

    def walk(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.initialPlan()
        yield node
        children = node.children()
        for index in range(children.size()):
            yield from walk(children.apply(index))

    return list(walk(df._jdf.queryExecution().executedPlan()))


def get_shuffled_columns(df):
    """Return the set of column names for each shuffle exchange in the physical plan."""
    return [
        set(node.schema().fieldNames())
        for node in get_plan_nodes(df)
        if node.nodeName() == "Exchange"
    ]
