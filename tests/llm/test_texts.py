"""Personal data, licences, fingerprints, languages, mixing, packing and quotes on small rows."""

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from vulnlake.llm import language, licenses
from vulnlake.llm.fingerprints import edited_fingerprints
from vulnlake.llm.mixing import drawn, mix, split_quotas, targets
from vulnlake.llm.packing import best_fit, packed_texts
from vulnlake.llm.personal_data import personal_data, redacted
from vulnlake.llm.quotes import linked_conversations
from vulnlake.llm.text import word_count



# Invented addresses and numbers, none of a real person.
PRIVATE = [
    "a@b.com_x@y.z c@d e@f.g.h a@b.c@d.e", "1.2.3.4.5.6.7.8 0001.2.3.255 256.1.1.1", "4111 1111 1111 1111 and 4111111111111112",
    "+1 (743) 555-3824 +49.30.123456 ++1234567890 +1-", "\U0001f600 é a.b@c.de \U0001f600 +33 1 23 45 67 89", "", None, "1 " * 40,
    "a" * 50_000 + "@", "SSN: 123-45-6789, contact Mr. John Smith",
    "10.0.0.1 0.0.0.0 192.168.00.10 00.1.2.300 1.2.3.000 0256.1.1.1 1.2.3",
]


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def plain_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    return ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, (pattern, valid) in kinds.items()
                    for m in re.finditer(pattern, text) if valid(m))


def test_personal_data(documents):
    rows = {r.doc_id: r for r in personal_data(documents(PRIVATE)).collect()}
    for i, text in enumerate(PRIVATE):
        if i == 8:  # slow for a plain pattern; it has no match
            assert rows[i].spans == ""
            continue
        assert rows[i].base_sha256 == hashlib.sha256(plain_spans(text or "").encode()).hexdigest()
    assert rows[9].spans == "ssn:5:16,name:26:40"
    hidden = {r.doc_id: r for r in redacted(documents(PRIVATE)).collect()}
    assert hidden[4].text == "\U0001f600 é <EMAIL> \U0001f600 <PHONE>" and hidden[4].n_chars == len(hidden[4].text)
    assert hidden[7].text == PRIVATE[7] and hidden[6].text is None


def test_personal_data_in_a_long_list_of_matches(documents):
    # Invented addresses, more than one block and one chunk of them.
    text = "".join(f"n{i}@b.cd \U0001f600 10.0.0.{i % 300}, " for i in range(1500))
    row = personal_data(documents([text])).collect()[0]
    assert row.base_sha256 == hashlib.sha256(plain_spans(text).encode()).hexdigest()
    hidden = redacted(documents([text])).collect()[0].text
    assert hidden == "".join(f"<EMAIL> \U0001f600 {'<IP>' if i % 300 < 256 else f'10.0.0.{i % 300}'}, " for i in range(1500))


def test_every_notice_is_found_as_itself(documents):
    draw = random.Random(2)
    filler = lambda: " ".join(f"w{draw.randrange(500)}" for _ in range(60))
    texts = [f"{filler()}\n{text}. {filler()}" for _, text in licenses.NOTICES] + [filler(), "", None]
    rows = licenses.license_matches(documents(texts)).collect()
    assert {(r.doc_id, r.license) for r in rows} == {(i, name) for i, (name, _) in enumerate(licenses.NOTICES)}


def test_a_licence_match_has_a_cue_and_bands_that_meet():
    for _, text in licenses.NOTICES:
        words = re.findall(r"[a-z0-9]+(?:\.[0-9]+)*", text.lower())
        runs = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)]
        silent = [run for run in runs if not any(cue in run for cue in licenses.CUES)]
        assert len(silent) < licenses.MIN_CONTAINMENT * len(runs), text
        assert (1 - licenses.least_overlap(len(words))) ** licenses.BANDS < 1e-3, text


def test_fingerprints(documents):
    draw = random.Random(4)
    base = [f"w{draw.randrange(900)}" for _ in range(400)]
    texts = [" ".join(base), " ".join(base), " ".join(base[:300]) + " é", "one two", "", None, "\U0001f600" * 9]
    rows = sorted(edited_fingerprints(documents(texts)).collect())
    full = [t or "" for t in texts]
    for i, row in enumerate(rows):
        text, following = full[i], full[(i + 1) % len(full)]
        quarter = len(text) // 4
        edited = text[:len(text) - quarter] + following[:quarter]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert rows[0].fingerprint == rows[1].fingerprint and rows[0].near_next == 1
    shingles = lambda t: {tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)}
    a, b = shingles(full[1]), shingles(full[2])
    assert abs(rows[1].near_next - len(a & b) / len(a | b)) < 0.15
    assert rows[3].near_next == 0 and rows[4].near_next == 1


def test_languages(documents):
    draw = random.Random(6)
    sounds = {"aa": ["ka", "mo", "ti"], "bb": ["sch", "ung", "ein"], "cc": ["eau", "ille", "que"]}
    word = lambda name: "".join(draw.choices(sounds[name], k=3))
    names = [list(sounds)[i % 3] for i in range(300)]
    texts = [" ".join(word(name) for _ in range(draw.randrange(3, 60))) for name in names]
    docs = documents([*texts, None, "", "12 345 !"], lang=[*names, "aa", None, "bb"])
    rows = {r.doc_id: r for r in language.language_of_documents(docs).collect()}
    aside = [i for i in range(300) if rows[i].held_out]
    assert 40 < len(aside) < 120
    assert sum(rows[i].lang_pred == names[i] for i in aside) >= 0.98 * len(aside)
    assert all(rows[i].lang_pred == "und" and rows[i].score == 0 and not rows[i].accepted for i in (300, 301, 302))
    assert {r.lang_pred for r in language.language_of_documents(documents(["some text"], lang=[None])).collect()} == {"und"}
    trained = language.train(texts[:60], names[:60])
    assert trained.predict("½ ² 12")[0] == "und" and trained.predict("½ é")[0] != "und"


def test_mix_targets():
    assert targets([100, 100, 100]) == [50, 100, 150]
    assert targets([1000, 10, 0]) == [980, 30, 0]
    assert targets([]) == [] and targets([0, 0]) == [0, 0]
    quotas = np.array([5, 0, 17])
    split = split_quotas(quotas, 4)
    assert (split.sum(axis=0) == quotas).all() and set(split.sum(axis=1)) <= {5, 6}


def test_mix(documents):
    draw = random.Random(8)
    texts = ["w " * draw.randrange(1, 60) for _ in range(900)] + [None, ""]
    docs = documents(texts, source=[["a", "b", None][i % 3 if i > 30 else 0] for i in range(902)])
    rows = mix(docs.withColumn("size", word_count(F.col("text"))))
    again = {r.doc_id: r.copies for r in rows.collect()}
    by_source = {r.source: r for r in rows.groupBy("source").agg(
        F.first("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()}
    assert len(by_source) == 3 and all(abs(r.taken - r.target) <= 5 for r in by_source.values())
    assert max(again.values()) <= 3 and again == {r.doc_id: r.copies for r in rows.collect()}
    assert drawn(rows).count() == sum(again.values())
    assert mix(docs.limit(0).withColumn("size", F.lit(1))).count() == 0


def test_mix_goes_on_after_a_block_with_a_very_long_document(spark):
    sizes = [(i, "a", 100) for i in range(2000)] + [(2000 + i, "a", 300_000) for i in range(40)] + [(3000, "b", 9_000_000)]
    rows = mix(spark.createDataFrame(sizes, "doc_id long, source string, size long"), weights=(1, 149)).where("source = 'a'").collect()
    taken = sum(r.size * r.copies for r in rows)
    assert 100_000 < rows[0].target < 150_000 and abs(taken - rows[0].target) <= 100
    assert all(len(r.shards) == r.copies for r in rows)


def test_packing(documents):
    sequence, offset, capacity = best_fit(np.array([5, 3, 8, 2, 0, 8]), (4, 8))
    assert capacity.sum() == 28 and offset[4] >= 0
    texts = ["  a b\tc  d e\nf g h i j ", "a b", "", None, "x " * 8, "a b"]
    rows = packed_texts(documents(texts), lengths=(4, 8)).collect()
    for i, text in enumerate(texts):
        pieces = sorted((r.piece, r.text) for r in rows if r.doc_id == i)
        assert text is None or "".join(p[1] for p in pieces) == text
    unnamed = documents(texts).withColumn("doc_id", F.when(F.col("doc_id") > 1, F.col("doc_id")))
    assert sorted(r.text or "" for r in packed_texts(unnamed, lengths=(4, 8)).collect()) == sorted(r.text or "" for r in rows)
    for sequence_id in {r.sequence_id for r in rows}:
        inside = sorted((r.offset, r.n_words, r.capacity) for r in rows if r.sequence_id == sequence_id and r.n_words)
        ends = [0] + [a + n for a, n, _ in inside]
        assert [a for a, _, _ in inside] == ends[:-1] and all(ends[-1] <= c for _, _, c in inside)


def test_conversations_from_quotes(spark):
    # An invented exchange of messages.
    messages = [
        (1, "user", "How do I sort?\nIn place."), (2, "assistant", "Call sort.\n> How do I sort?\n> In place."),
        (3, "user", "Thanks!\nOn Monday, Bo wrote:\n> Call sort.\n>> How do I sort?\n>> In place."), (4, "user", "Hello"),
        (5, "user", "Both work.\n>  how do I SORT? in place."), (6, "user", None), (7, "user", "> never written"),
    ]
    rows = {r.message_id: r for r in linked_conversations(spark.createDataFrame(messages, "message_id long, role string, text string")).collect()}
    assert {i: (r.conversation_id, r.parent_id) for i, r in rows.items()} == {
        1: (1, None), 2: (1, 1), 3: (1, 2), 4: (4, None), 5: (1, 1), 6: (6, None), 7: (7, None)}
    assert rows[3].text == "Thanks!" and rows[7].text == ""


def test_replies_find_the_nearest_message_and_deeper_quotes(spark):
    # Invented messages: two exchanges that open alike, and one whose second and third message are missing.
    messages = [
        (1, "Hello there"), (2, "First answer\n> Hello there"), (11, "Hello there"), (12, "Second answer\n> Hello there"),
        (21, "A question"), (24, "Last word\n> Lost reply\n>> Lost answer\n>>> A question"), (25, "More\n> \n>> A question"),
    ]
    rows = linked_conversations(spark.createDataFrame([(i, "user", text) for i, text in messages], "message_id long, role string, text string"))
    assert {r.message_id: (r.conversation_id, r.parent_id) for r in rows.collect()} == {
        1: (1, None), 2: (1, 1), 11: (11, None), 12: (11, 11), 21: (21, None), 24: (21, 21), 25: (21, 21)}


def test_short_thanks_do_not_join_conversations(spark):
    # Invented messages; the one that message 12 answers is missing, and message 3 happens to say the same.
    messages = [
        (1, "How do I sort a list?"), (2, "Call its sort method.\n> How do I sort a list?"), (3, "Thanks!\n> Call its sort method."),
        (4, "You are welcome.\n> Thanks!\n>> Call its sort method."), (11, "An unrelated question"), (12, "Any time.\n> Thanks!"),
    ]
    rows = linked_conversations(spark.createDataFrame([(i, "user", text) for i, text in messages], "message_id long, role string, text string"))
    assert {r.message_id: (r.conversation_id, r.parent_id) for r in rows.collect()} == {
        1: (1, None), 2: (1, 1), 3: (1, 2), 4: (1, 3), 11: (11, None), 12: (12, None)}
