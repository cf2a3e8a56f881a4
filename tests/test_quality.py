"""Each rule type can fail, NULL handling follows the rule, and empty tables are decided explicitly."""

from riskloom.operators import quality
from riskloom.operators.quality import Rule, run_suite


def report(spark, rows, schema, rules):
    df = spark.createDataFrame(rows, schema)
    return {r["rule_no"]: r for r in run_suite(df, rules, "t").collect()}


def test_every_rule_kind_fails_on_bad_rows(spark):
    rules = [
        Rule("column_exists", "missing_col"),
        Rule("not_null", "a"),
        Rule("unique", "a"),
        Rule("between", "x", 0, 10),
        Rule("in_set", "s", values=("p", "q")),
        Rule("mean_between", "x", 0, 1),
        Rule("unique_proportion_between", "s", 0.9, 1.0),
    ]
    rows = [(1, 1.0, "p"), (1, 20.0, "z"), (None, float("nan"), "p"), (2, None, None)]
    r = report(spark, rows, "a long, x double, s string", rules)
    assert r[1]["success"] is False and r[1]["unexpected_count"] is None
    assert (r[2]["unexpected_count"], r[2]["success"]) == (1, False)
    assert (r[3]["unexpected_count"], r[3]["success"]) == (2, False)  # both rows holding the repeated 1
    assert (r[4]["unexpected_count"], r[4]["success"]) == (2, False)  # 20.0 and NaN, NULL not counted
    assert r[4]["observed"] == 2 / 3
    assert (r[5]["unexpected_count"], r[5]["success"]) == (1, False)
    assert r[6]["success"] is False
    assert r[7]["success"] is False and abs(r[7]["observed"] - 2 / 3) < 1e-12


def test_mostly_tolerates_a_share(spark):
    rows = [("W",)] * 19 + [("X",)]
    r = report(spark, rows, "s string", [Rule("in_set", "s", values=("W",), mostly=0.95)])
    assert r[1]["success"] is True and r[1]["unexpected_count"] == 1


def test_empty_table_row_rules_pass_aggregate_rules_fail(spark):
    r = report(spark, [], "x double", [Rule("not_null", "x"), Rule("between", "x", 0, 1),
                                      Rule("mean_between", "x", 0, 1)])
    assert r[1]["success"] and r[2]["success"] and not r[3]["success"]


def test_duplicate_rules_run_once():
    assert len(quality.distinct_rules(quality.CAMPAIGN_RULES + [Rule("not_null", "y")])) == 8


def test_gate_raises_after_failures(spark):
    summary = [{"suite": "t", "rules_failed": 1}]
    try:
        quality.enforce_gate(summary)
    except quality.QualityGateError:
        return
    raise AssertionError("gate did not fail")
