from vitrina.llm.quotations import link_quotations

# Invented chat turns.
TURNS = [
    (1, 0, "a", "Where is  the Key?\nI looked twice."),
    (1, 1, "b", "> where is the key?\nUnder the mat."),
    (1, 2, "a", ">> Where is the key?\r\n> Under the mat.\r\nFound it."),
    (1, 3, "c", "> I looked twice.\n> Where is the key?\n> Found it.\nMe too."),
    (1, 4, "c", "> nobody wrote this\n\nHello"),
    (1, 5, "b", ">Found it.\nGood."),
    (1, 5, "b", ">Found it.\nGood."),
    (2, 0, "a", None),
    (2, 1, "a", ""),
    (2, 2, "b", "> Found it.\nOther talk"),
    (2, None, "b", "> Other talk"),
]


def test_replies_are_linked_and_quotes_removed(spark):
    turns = spark.createDataFrame([(*t, 1) for t in TURNS], "conv_id long, turn long, role string, text string, parent int")
    out = sorted((tuple(r) for r in link_quotations(turns).collect()), key=str)
    assert out == sorted([
        (1, 0, "a", "Where is  the Key?\nI looked twice.", None, 0, 0),
        (1, 1, "b", "Under the mat.", 0, 0, 1),
        (1, 2, "a", "Found it.", 1, 0, 2),
        (1, 3, "c", "Me too.", 0, 0, 1),
        (1, 4, "c", "Hello", None, 4, 0),
        (1, 5, "b", "Good.", 2, 0, 3),
        (1, 5, "b", "Good.", 2, 0, 3),
        (2, 0, "a", None, None, 0, 0),
        (2, 1, "a", "", None, 1, 0),
        (2, 2, "b", "Other talk", None, 2, 0),
        (2, None, "b", "", None, None, 0),
    ], key=str)
    assert link_quotations(turns.limit(0)).count() == 0


def test_long_chains_of_replies(spark):
    rows = [(7, 0, "a", "line 0")] + [(7, i, "a", f"> line {i - 1}\nline {i}") for i in range(1, 50)]
    out = link_quotations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((r.turn, r.thread, r.depth, r.text) for r in out) == [(i, 0, i, f"line {i}") for i in range(50)]
