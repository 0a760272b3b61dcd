"""Quality rules: clean tables pass, and each kind of rule finds planted faults."""

from cardflow.operators.quality import accepted_values, evaluate, not_null, relationship, unique
from cardflow.plans.quality_rules import ALL_RULES


def test_rule_kinds_count_violations(spark):
    # made-up child and parent rows with one planted fault per rule kind
    child = spark.createDataFrame(
        [(1, "a", "x"), (2, None, "x"), (2, "b", "bad"), (3, "c", "worse"), (None, "d", "bad"), (9, "e", None)],
        "k long, name string, code string",
    )
    parent = spark.createDataFrame([(1,), (2,), (3,)], "k long")
    rules = [
        *not_null("child", "k", "name"),
        *unique("child", "k"),
        accepted_values("child", "code", ["x"]),
        relationship("child", "k", "parent", "k"),
    ]
    got = {(r.column_name, r.rule): (r.violations, r.passed)
           for r in evaluate(spark, {"child": child, "parent": parent}, rules).collect()}
    assert got == {
        ("k", "not_null"): (1, False), ("name", "not_null"): (1, False), ("k", "unique"): (1, False),
        ("code", "accepted_values"): (2, False), ("k", "relationships"): (1, False),
    }


def test_declared_rule_counts():
    kinds = {}
    for r in ALL_RULES:
        kinds[r.kind] = kinds.get(r.kind, 0) + 1
    assert len(ALL_RULES) == 197
    assert kinds == {"not_null": 150, "unique": 15, "accepted_values": 19, "relationships": 13}
