"""Key derivation, match form and rules on hand-worked vectors."""

from decimal import Decimal as D

import pytest

from loanrecon.functions import (
    customer_key,
    included_flag,
    is_commercial,
    loan_key,
    match_key,
    resolve_orig_fico,
    resolve_orig_ltv,
    review_key,
    short_number,
)

# loan number, customer key, loan key, short number
VECTORS = [
    ("01-10000001", "10000001", "01-10000001", "10000001"),
    ("02-10000001", "10000001", "02-10000001", "10000001"),
    ("01-71234598", "07123458", "01-07123458", "71234598"),
    ("01-71234508", "07123458", "01-07123458", "71234508"),
    ("01-7123458", "07123458", "01-07123458", "-7123458"),
    ("01X71234598", "07123458", "01-07123458", "71234598"),
    ("01-7", "077", "01-077", "01-7"),
    ("12", "12", "12", "12"),
    ("01-10000001 ", "0000001 ", "01-10000001 ", "0000001 "),
    (None, None, None, None),
]


def test_key_vectors(spark):
    df = spark.createDataFrame([(v[0],) for v in VECTORS], "n string")
    got = df.select("n", customer_key("n"), loan_key("n"), short_number("n")).collect()
    assert [tuple(r) for r in got] == VECTORS


def test_review_key_by_source(spark):
    rows = [("AFS", "A1", "L1"), ("afs ", "A2", "L2"), ("ML", "A3", "L3"), ("IL", "A4", None), (None, "A5", "L5")]
    df = spark.createDataFrame(rows, "src string, acct string, n string")
    got = [r[0] for r in df.select(review_key("src", "acct", "n")).collect()]
    assert got == ["A1", "A2", "L3", None, "L5"]


def test_match_key_ignores_case_and_trailing_spaces_only(spark):
    df = spark.createDataFrame([("Open ",), (" OPEN",), ("open",), (None,), ("straße",)], "s string")
    got = [r[0] for r in df.select(match_key("s")).collect()]
    assert got == ["OPEN", " OPEN", "OPEN", None, "STRASSE"]


@pytest.mark.parametrize(
    "category, expected",
    [("Commercial Real Estate Mtgs", True), ("MULTIFAMILY MTGS 5+ UNITS  ", True), ("Consumer", False), (None, None)],
)
def test_is_commercial(spark, category, expected):
    df = spark.createDataFrame([(category,)], "c string")
    assert df.select(is_commercial("c")).first()[0] is expected


def test_orig_fico_rule(spark):
    rows = [(True, 700, 650), (True, None, 650), (False, 700, 650), (None, 700, 650)]
    df = spark.createDataFrame(rows, "c boolean, g int, m int")
    got = [r[0] for r in df.select(resolve_orig_fico("c", "g", "m")).collect()]
    assert got == [700, 650, 650, 650]


def test_orig_ltv_rule_every_branch(spark):
    # commercial, lien, employee matched, ltv_final, emp eltv, emp ecltv, facts eltv, facts ecltv
    rows = [
        (True, 1, True, D(1), D(2), D(3), D(4), D(5)),      # collateral wins
        (True, 1, False, None, D(2), D(3), D(4), D(5)),     # commercial without collateral stays NULL
        (False, 1, True, D(1), D(2), D(3), D(4), D(5)),     # employee eltv
        (False, 1, True, D(1), None, D(3), D(4), D(5)),     # employee NULL does not fall back
        (False, 1, False, D(1), None, None, D(4), D(5)),    # facts eltv
        (False, 2, True, D(1), D(2), D(3), D(4), D(5)),     # employee ecltv
        (False, None, False, D(1), D(2), D(3), D(4), D(5)), # NULL lien: facts ecltv
        (None, 1, False, D(1), D(2), D(3), D(4), D(5)),     # NULL category: not commercial
    ]
    schema = "c boolean, lien int, e boolean, lf decimal(9,4), ee decimal(9,4), ec decimal(9,4), fe decimal(9,4), fc decimal(9,4)"
    df = spark.createDataFrame(rows, schema)
    got = [r[0] for r in df.select(resolve_orig_ltv("c", "lien", "e", "lf", "ee", "ec", "fe", "fc")).collect()]
    assert got == [D(1), None, D(2), None, D(4), D(3), D(5), D(4)]


def test_included_flag(spark):
    df = spark.createDataFrame([("x",), (None,)], "r string")
    assert [r[0] for r in df.select(included_flag("r IS NOT NULL")).collect()] == ["Y", "N"]


def _python_customer_key(n):
    if n is None:
        return None
    if n[3:4] == "7":
        return "0" + n[3:9] + n[-1:]
    return n[-8:]


def _python_loan_key(n):
    if n is None:
        return None
    if n[3:4] == "7":
        return n[:2] + "-0" + n[3:9] + n[-1:]
    return n


def test_key_derivation_matches_plain_slicing(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    alphabet = st.sampled_from(list("0123456789-7 Xé"))

    @settings(max_examples=5, deadline=None)
    @given(st.lists(st.one_of(st.none(), st.text(alphabet, max_size=14)), min_size=1, max_size=60))
    def check(numbers):
        df = spark.createDataFrame([(n,) for n in numbers], "n string")
        got = [tuple(r) for r in df.select(customer_key("n"), loan_key("n"), short_number("n")).collect()]
        want = [(_python_customer_key(n), _python_loan_key(n), None if n is None else n[-8:]) for n in numbers]
        assert got == want

    check()
