"""Correlation rule tables: column aliases, pattern splitting, matching."""

from __future__ import annotations

from ledgerlens.operators import correlation


def test_aliases_and_defaults(spark):
    rules = spark.createDataFrame(
        [(1, "511*", "632*", "Revenue vs cost", " Inverse "),
         (2, "511*,513*", "632*", None, None),
         (3, None, "632*", "no left side", "directional"),
         (4, " 6321 | 6327 ", "5111|", "padded", "NEG")],
        "rule_id bigint, Left_Pattern string, right string, message string, direction string")
    norm = {r.rule_id: r for r in correlation.normalise_rules(rules).collect()}
    assert set(norm) == {1, 2, 4}                       # a rule without a side is dropped
    assert norm[1].relation == "inverse" and norm[4].relation == "inverse"
    assert norm[2].relation == "directional" and norm[2].cause == "Correlation mismatch"
    assert norm[2].left_patterns == ["511*,513*"]       # a comma does not split by default
    assert norm[4].left_patterns == ["6321", "6327"] and norm[4].right_patterns == ["5111"]
    split = {r.rule_id: r for r in correlation.normalise_rules(rules, split_commas=True).collect()}
    assert split[2].left_patterns == ["511*", "513*"]


def test_pattern_matching_counts_each_code_once(spark):
    rules = spark.createDataFrame([(7, "511*|5111", "999*", "c", "directional")],
                                  "rule_id bigint, left_patterns string, right_patterns string, "
                                  "cause string, relation string")
    codes = spark.createDataFrame([("5111",), ("5118",), ("511",), ("6321",)], "account_code string")
    got = sorted((r.side, r.account_code) for r in
                 correlation.rule_codes(correlation.normalise_rules(rules), codes).collect())
    assert got == [("L", "511"), ("L", "5111"), ("L", "5118")]
