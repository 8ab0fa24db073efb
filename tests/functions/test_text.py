from shoalmark.functions import text


def test_normalise_keyword_uppercases_only_ascii(evaluate):
    # Synthetic input: the long s would upper-case to an ASCII S.
    assert evaluate(
        text.normalise_keyword("t"), "t string", ["  Trap ", "ſablefish", None]
    ) == ["TRAP", None, None]


def test_mentions_matches_literal_substrings_ignoring_case(evaluate):
    comments = ["BOTTOM tow", "a.b", "axb", "", None]
    assert evaluate(text.mentions("t", ["ottom", "a.b"]), "t string", comments) == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_capitalise_and_title_case_name(evaluate):
    assert evaluate(text.capitalise("t"), "t string", ["HOOK  AND k/L", None]) == [
        "Hook  And K/l",
        None,
    ]
    names = [" ÉTOILE  crabs AND worms ", "unidentified sp.", "", None]
    assert evaluate(text.title_case_name("t"), "t string", names) == [
        "Étoile crabs and worms",
        "unidentified sp.",
        "",
        None,
    ]


def test_zero_pad_code_and_composite_key(evaluate):
    assert evaluate(text.zero_pad_code("c"), "c int", [42, 396, 1234, None]) == [
        "042",
        "396",
        "1234",
        None,
    ]
    assert evaluate(
        text.composite_key("a", "b"), "a int, b string", [(3, "x"), (None, "x")]
    ) == ["3-x", "NA-x"]


def test_normalise_hail_number(evaluate):
    # Synthetic examples of manually entered hail numbers.
    cases = {
        " 00120 /2": "120",
        "000": "0",
        "9" * 30: "9" * 30,
        "n/a": None,
        "12 3": None,
        "12\n": None,
        "": None,
    }
    assert evaluate(text.normalise_hail_number("t"), "t string", list(cases)) == list(
        cases.values()
    )


def test_parse_stratum_label_requires_full_match(evaluate):
    labels = [
        "North:50-125m",
        "a:b:1-2m",
        "North:50-125m ",
        "North:50-125m\n",
        "unlabelled",
        None,
    ]
    parsed = evaluate(text.parse_stratum_label("t"), "t string", labels)
    assert parsed == [{"name": "North", "low": 50, "high": 125}] + [None] * 5


def test_formats_number_ranges_as_prose_list(evaluate):
    years = [
        [2003, 2001, 2002],
        [2001, 2002, 2004],
        [2004, 1999, None, 2001, 2002, 2002],
        [],
    ]
    expected = ["2001-2003", "2001-2002 and 2004", "1999, 2001-2002, and 2004", ""]
    assert (
        evaluate(
            text.format_prose_list(text.format_number_ranges("y")),
            "y array<int>",
            years,
        )
        == expected
    )
