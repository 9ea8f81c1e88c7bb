from facetflow.llm import linededup
from facetflow.llm.shipping import ship_package
from tests.llm.rows import documents, odd_documents, prose


def test_lines_cover_the_text():
    text = "One two. Three four\nfive Six SEVEN EIGHT! nine\n\n  ten"
    lines = linededup.split_lines(text)
    assert "".join(lines) == text
    assert [x.strip() for x in lines] == ["One two.", "Three four", "five", "Six SEVEN EIGHT!", "nine", "ten"]


def test_patience_keeps_order():
    # 3 moved to the front on the other side: it is not aligned, the rest is.
    assert linededup.patience_aligned([1, 2, 3, 4, 5], [3, 1, 2, 4, 5]) == {0, 1, 3, 4}
    assert linededup.patience_aligned([7, 7, 1, 7], [1, 7, 7]) == {2, 3}
    assert linededup.patience_aligned([], [1]) == set()


def test_shared_blocks_share_an_anchor():
    lines = [f"{prose(k, 7)}" for k in range(40)]
    hashes = linededup.line_hashes(lines)
    for start in range(0, 30, 3):
        block = hashes[start : start + 6]  # 42 words
        other = [*range(5), *block, *range(5, 9)]
        ours = linededup.anchor_runs(hashes, [7] * 40, 40)
        assert ours & linededup.anchor_runs(other, [7] * len(other), 40)


def test_later_document_loses_the_passage(spark):
    ship_package(spark)
    passage = prose(10, 60).rstrip(".") + "."
    first, later, short = prose(11, 90) + " " + passage, "starts so " + passage + " and goes on", prose(12, 50) + " " + " ".join(passage.split()[:15])
    docs = documents(spark, [first, later, short, first, prose(13, 70)])
    cleaned = linededup.remove_repeated_lines(docs)
    assert cleaned.columns == docs.columns
    texts = {r["doc_id"]: r["text"] for r in cleaned.collect()}
    assert texts[0] == first and texts[2] == short and texts[4] == prose(13, 70)
    assert texts[1].split() == ["starts", "so", "and", "goes", "on"]
    assert texts[3] == ""


def sentence(seed, words):
    """One line of so many invented words."""
    return prose(seed, words).replace(".", "").capitalize() + "."


def test_earlier_holder_of_one_line_hides_no_passage(spark):
    ship_package(spark)
    texts = []
    for k in range(100, 200, 10):
        passage = [sentence(k, 25), sentence(k + 1, 15), sentence(k + 2, 15)]
        texts += [passage[0] + " " + sentence(k + 3, 40), " ".join(passage), " ".join([*passage, "Own end."])]
    report = {r["doc_id"]: r["text"] for r in linededup.repeated_line_report(documents(spark, texts)).collect()}
    assert [report[k] for k in range(2, len(texts), 3)] == ["Own end."] * 10
    assert all(report[k] == texts[k] for k in range(len(texts)) if k % 3 == 0)


def test_repeated_and_reordered_passages_go(spark):
    ship_package(spark)
    a, b = (" ".join(sentence(k + n, 15) for n in range(4)) for k in (300, 310))
    x, y, z = (sentence(k, 30) for k in (320, 330, 340))
    twice_first = [f"{x} {a} {y} {a} {z}", f"Own start. {a} Own end."]
    twice_later = [f"{x} {b} {y}", f"Own start. {b} Own middle. {b} Own end."]
    c, d = (" ".join(sentence(k + n, 15) for n in range(4)) for k in (350, 360))
    reverse = [f"{c} {z} {d}", f"Own start. {d} Own middle. {c} Own end."]
    report = {r["doc_id"]: r["text"] for r in linededup.repeated_line_report(documents(spark, [*twice_first, *twice_later, *reverse])).collect()}
    assert report[1] == "Own start. Own end."
    assert report[3] == report[5] == "Own start. Own middle. Own end."


def test_passage_of_thirty_words_goes_by_default(spark):
    ship_package(spark)
    passage = sentence(400, 15) + " " + sentence(401, 15)
    docs = documents(spark, [passage + " First end.", "Own start. " + passage + " Own end."])
    assert [r["text"] for r in linededup.remove_repeated_lines(docs).orderBy("doc_id").collect()] == [passage + " First end.", "Own start. Own end."]


def test_many_copies_have_one_partner(spark):
    ship_package(spark)
    docs = documents(spark, [prose(20, 100)] * 50)
    sequences = linededup._line_sequences(docs, "doc_id", "text", 40)
    assert {len(r["partners"]) for r in linededup._partners(sequences).collect()} == {1}


def test_odd_rows(spark):
    ship_package(spark)
    docs = odd_documents(spark)
    report = {r["doc_id"]: r for r in linededup.repeated_line_report(docs).collect()}
    assert report[1]["text"] is None and report[2]["text"] == "" and report[3]["text"] == " \n\t "
    assert report[5]["text"] == prose(2, 80) and report[6]["text"] == "" and report[6]["removed_words"] == 80
    assert linededup.remove_repeated_lines(docs).count() == docs.count()
    assert linededup.remove_repeated_lines(docs.where("false")).count() == 0
