"""Filter audit, token alignment and benchmark overlap against plain versions. All texts are made up for the tests."""

import hashlib
import itertools
import os
import random
import re

import pytest
import sentencepiece
from tokenizers import Tokenizer

from vulnlake.llm import contamination, filter_audit, token_alignment

ODD = [None, "", " \n\t", "word", "a  b\r\n c ", "<|endoftext|> <s> <0x41>", "naïve café ½ 漢字 😀", "x" * 5000, "|"]


def made_up_texts(seed, count, longest=300):
    draw = random.Random(seed)
    words = ["the", "of", "Alpha", "BETA", "gamma", "delta", "naïve", "x|y", "#1", "zeta,", "eta\n", "theta"]
    texts = [" ".join(draw.choices(words[:draw.randint(2, 12)], k=draw.randint(1, longest))) for _ in range(count)]
    return ODD + texts + texts[: count // 3]


def test_filters_in_every_order(spark, documents):
    texts = made_up_texts(1, 60)
    draw = random.Random(2)
    langs = [draw.choice(["en", "de", None]) for _ in texts]
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1]), "extra") for i in range(0, len(texts), 2)]
    marked = {i: (good == 1, toxic == 1) for i, good, toxic, _ in labels}
    table = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int, part string")

    def fails(i):
        text = texts[i] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any((other or "") == text for other in texts[:i]),
        }

    failed = [fails(i) for i in range(len(texts))]
    expected = {}
    for part in {lang or "" for lang in langs}:
        ids = [i for i, lang in enumerate(langs) if (lang or "") == part]
        for order in itertools.permutations("ABCDE"):
            left = set(ids)
            for step, name in enumerate(order, 1):
                removed = {i for i in left if failed[i][name]}
                left -= removed
                unique = sum(failed[i][name] and sum(failed[i].values()) == 1 for i in ids)
                lost = [sum(marked.get(i, (False, False))[k] for i in removed) for k in (0, 1)]
                expected[part, "".join(order), step] = [
                    len(left), len(removed), sum(failed[i][name] for i in ids) - len(removed), unique, *lost]
    shapley = {}
    for (part, order, step), row in expected.items():
        shapley[part, order[step - 1]] = shapley.get((part, order[step - 1]), 0) + row[1]
    found = {tuple(row)[:3]: list(row)[3:10] for row in filter_audit.filter_interactions(documents(texts, lang=langs), table).collect()}
    assert found == {key: [*row, shapley[key[0], key[1][key[2] - 1]]] for key, row in expected.items()}


def test_merges_of_sorted_lists():
    draw = random.Random(3)
    for _ in range(300):
        lists = [sorted(draw.sample(range(60), draw.randint(0, 40))) for _ in range(draw.randint(0, 5))]
        merged = filter_audit.union(lists)
        assert merged == sorted(set().union(*lists))
        ids = sorted(draw.sample(range(60), 20))
        assert filter_audit.divided(ids, merged) == ([i for i in ids if i in merged], [i for i in ids if i not in merged])


def test_no_documents_to_filter(spark, documents):
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert filter_audit.filter_interactions(documents([]), labels).count() == 0


def test_repeated_rows_and_far_ids_count_once(spark):
    rows = [(7, "a", "en"), (7, "a", "en"), (2**60, "a", "en"), (None, "a", "en")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([(7, 1, 0)], "doc_id bigint, quality int, toxic int")
    first = filter_audit.filter_interactions(docs, labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (first["kept"], first["removed"], first["good_lost"]) == (1, 1, 0)


@pytest.fixture(scope="module")
def alignment(spark, documents):
    texts = made_up_texts(4, 30) + ["  indented\n\n  code  {\n\t}", "it's 12345  　 wide"]
    return texts, {row["doc_id"]: row for row in token_alignment.token_alignment(documents(texts)).collect()}


def test_alignment_matches_plain_version(alignment):
    texts, found = alignment
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    # Byte-level BPE writes bytes that aren't printable as characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(c): c for c in printable} | {chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in printable)}

    def ends(tokens):
        return list(itertools.accumulate(map(len, tokens)))

    links, groups = {}, {}
    for doc_id, text in enumerate(texts):
        ids_a, ids_b = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        bytes_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in map(b.id_to_piece, ids_b)]
        if text and not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            ids_a = ids_b = bytes_a = bytes_b = []
        ends_a, ends_b = ends(bytes_a), ends(bytes_b)
        start_a = start_b = 0
        links[doc_id], groups[doc_id] = [], []
        for end in sorted(set(ends_a) & set(ends_b)):
            i, j = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups[doc_id].append(",".join(map(str, ids_a[start_a:i])) + "|" + ",".join(map(str, ids_b[start_b:j])))
            links[doc_id].append((ids_a[i - 1], ids_b[j - 1]))
            start_a, start_b = i, j
        assert (found[doc_id]["n_a"], found[doc_id]["n_b"]) == (len(ids_a), len(ids_b))
    everywhere = [link for own in links.values() for link in own]
    counts = {link: everywhere.count(link) for link in set(everywhere)}
    most = {}
    for (_, token), count in counts.items():
        most[token] = max(count, most.get(token, 0))
    for doc_id, own in links.items():
        row = found[doc_id]
        assert row["n_groups"] == row["n_links"] == len(own)
        assert row["n_best"] == sum(counts[link] == most[link[1]] for link in own)
        assert row["count_sum"] == sum(counts[link] for link in own)
        assert row["groups_sha256"] == (hashlib.sha256(";".join(groups[doc_id]).encode()).hexdigest() if own else "")


def test_no_documents_to_align(documents):
    assert token_alignment.token_alignment(documents([])).count() == 0


def plain_overlap(texts, items):
    def words(text):
        lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    windows = [(item, found[i:i + 10]) for item, found in ((item, words(text)) for item, text in items) if found
               for i in range(max(1, len(found) - 9))]
    for text in texts:
        own, hits, seen = words(text), set(), set()
        for item, window in windows:
            for i in range(len(own) - len(window) + 1):
                if own[i:i + len(window)] == window:
                    hits.update(range(i, i + len(window)))
                    seen.add(item)
        yield len(own), sorted(hits), sorted(map(str, seen - {None}))


@pytest.mark.parametrize("per_pass", [contamination.WINDOWS_PER_PASS, 7])
def test_benchmark_overlap_matches_plain_version(spark, documents, monkeypatch, per_pass):
    monkeypatch.setattr(contamination, "WINDOWS_PER_PASS", per_pass)
    draw = random.Random(5)
    vocabulary = ["a", "B", "c1", "é", "İ", "the"]

    def text(count):
        return "".join(draw.choice(vocabulary) + draw.choice([" ", ", ", "-", "\n"]) for _ in range(count))

    items = [(i, text(draw.randint(10, 25))) for i in range(12)] + [
        (20, "Only three words"), (21, "c1"), (22, "--"), (23, None), (24, "only THREE words!"), (None, "nameless"), (3, "twice listed item")]
    texts = ODD + [text(40) for _ in range(20)] + [f"{text(5)} {body} {text(5)}" for _, body in items[:14]] + [
        "so only three words here", "nameless", "twice listed item"]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string").withColumnRenamed("text", "text")
    found = {r["doc_id"]: (r["n_words"], r["hits"], r["items"]) for r in contamination.benchmark_overlap(documents(texts), benchmark).collect()}
    assert found == dict(enumerate(plain_overlap(texts, items)))


def test_empty_benchmark_and_no_documents(spark, documents):
    nothing = spark.createDataFrame([], "item_id bigint, text string")
    assert [r["hits"] for r in contamination.benchmark_overlap(documents(["some text"]), nothing).collect()] == [[]]
    assert contamination.benchmark_overlap(documents([]), nothing).count() == 0
