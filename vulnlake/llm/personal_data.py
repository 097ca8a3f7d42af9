"""Personal data in texts, by weak supervision over fixed patterns.

E-mail addresses, IP addresses, card numbers and phone numbers are found by exact patterns and are
always reported. Three further kinds have no pattern that is reliable alone: national identity
numbers, bank account numbers and names of persons. For them, a loose pattern proposes candidates and
three labelers vote: the strict format, a gazetteer (valid areas, countries, given names) and the
words before the candidate. The same labelers vote on the exact spans, which are known to be right.
Votes are counted over the whole corpus; expectation-maximisation estimates from the counts how
reliable each labeler is, and a logistic classifier, trained on the estimated labels, decides.

All work on texts is done by column expressions. What reaches the driver is one count for each kind
and combination of votes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnlake.llm.steps import stored
from vulnlake.llm.text import bind, running

BASE_KINDS = ("email", "ip", "card", "phone")
FURTHER_KINDS = ("ssn", "iban", "name")
KINDS = BASE_KINDS + FURTHER_KINDS

# A match may begin where the last one ended, or where its first character class begins; a start
# inside a run could only repeat a failure.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_PATTERNS = {
    "email": _EMAIL, "ip": _IP, "card": _CARD, "phone": _PHONE,
    "ssn": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "name": r"(?<!\p{L})(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Monsieur|Madame|Señor|Señora)\.? \p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+)?",
}
#: Cheap tests that every text with a match passes.
_HINTS = {
    "email": r"@[A-Za-z0-9-]++\.", "ip": r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){12}", "phone": r"\+[0-9]",
    "ssn": r"[0-9]-[0-9]{2}-[0-9]{4}", "iban": r"[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}",
    "name": r"(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Monsieur|Madame|Señor|Señora)\.? \p{Lu}",
}
#: A number up to 255 behind any zeros; zeros alone are the number zero.
_OCTET = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{0,2})"
#: Strict format of a whole match.
_FORMATS = {
    "email": r"^[^@]{1,64}@.+\.[A-Za-z]{2,}$", "ip": ".", "card": ".", "phone": ".",
    "ssn": r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}$",
    "iban": r"^[A-Z]{2}[0-9]{2}(?: [A-Z0-9]{4}){3,7}(?: [A-Z0-9]{1,3})?$|^[A-Z]{2}[0-9]{2}[0-9A-Z]*[0-9]{6}[0-9A-Z]*$",
    "name": r" \p{Lu}\p{Ll}+ \p{Lu}\p{Ll}+$",
}
#: Top-level domains, number ranges, country codes and given names that are common in real data.
_GAZETTEERS = {
    "email": r"\.(?:com|org|net|edu|gov|io|de|fr|es|uk|eu|info)$", "ip": r"^(?!0|127|255)", "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6)",
    "phone": r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
    "ssn": r"^(?:[0-6]|7[0-6])",
    "iban": r"^(?:AT|BE|CH|CZ|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE)",
    "name": r"(?:James|Mary|John|Patricia|Robert|Jennifer|Michael|Linda|David|Elizabeth|Anna|Maria|Peter|Thomas|Hans|"
            r"Julia|Pierre|Marie|Jean|Sophie|Carlos|Carmen|José|Ana|Luis|Laura|Daniel|Sarah|Martin|Paul)(?: |$)",
}
#: Words that announce a kind of data.
_CONTEXTS = {
    "email": r"mail|contact|write", "ip": r"\bip\b|address|host|server", "card": r"card|visa|payment|credit",
    "phone": r"phone|call|tel|fax|mobile", "ssn": r"ssn|social security|identity", "iban": r"iban|account|bank|konto|compte",
    "name": r"patient|contact|signed|dear|sincerely|attention",
}
CONTEXT_CHARS = 40
CHUNK_CHARS = 1000
#: Labelers of a span: format, gazetteer, context.
LABELERS = 3


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits, every second one from the right doubled, add up to a multiple of ten."""
    places = F.filter(F.split(F.reverse(digits), ""), lambda d: d != "")
    summed = F.aggregate(
        F.transform(places, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
            (2 * d.cast("int")) % 10 + F.floor(d.cast("int") / 5).cast("int"))),
        F.lit(0), lambda total, d: total + d)
    return summed % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    """What a match must fulfil besides its pattern."""
    if kind == "ip":
        return found.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    if kind == "card":
        return F.length(_digits(found)).between(13, 19) & _luhn(_digits(found))
    if kind == "phone":
        return F.length(_digits(found)).between(9, 15)
    return F.lit(True)


def _votes(kind: str, found: Column, before: Column) -> Column:
    """One bit for each labeler that takes the match for personal data."""
    said = (found.rlike(_FORMATS[kind]), found.rlike(_GAZETTEERS[kind]), before.rlike(f"(?i)(?:{_CONTEXTS[kind]})"))
    return reduce(lambda a, b: a + b, (x.cast("int") * (1 << i) for i, x in enumerate(said)))


def _matches(text: Column, kind: str) -> Column:
    """Every valid match of a kind, leftmost first and without overlaps, with its place and votes.

    The stretches between matches give the places: a match starts after all that stands before it.
    """
    pattern = _PATTERNS[kind]
    parts = F.filter(
        F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"), F.split(text, pattern, -1).alias("gap")),
        lambda part: part["found"].isNotNull())
    end = lambda at, part: at + F.length(part["gap"]) + F.length(part["found"])
    placed = running(parts, F.lit(0), end, lambda at, part: F.struct(
        (at + F.length(part["gap"])).alias("start"), end(at, part).alias("end"), part["found"].alias("found"),
        F.right(part["gap"], F.lit(CONTEXT_CHARS)).alias("before"),
    ), "struct<start:int,end:int,found:string,before:string>")
    spans = F.transform(
        F.filter(placed, lambda m: _valid(kind, m["found"])),
        lambda m: F.struct(F.lit(KINDS.index(kind)).alias("kind"), m["start"].alias("start"), m["end"].alias("end"),
                           _votes(kind, m["found"], m["before"]).alias("votes")))
    none = F.array().cast("array<struct<kind:int,start:int,end:int,votes:int>>")
    return F.when(text.rlike(_HINTS[kind]), spans).otherwise(none)


def candidates(text: Column) -> Column:
    """Matches of all kinds as ``array<struct<kind, start, end, votes>>``, by kind, then place."""
    return F.concat(*(_matches(text, kind) for kind in KINDS))


@dataclass(frozen=True)
class SpanClassifier:
    """Weights of the labelers' votes and of each kind; a span counts from a sum above zero on."""

    votes: tuple[float, ...]
    kinds: tuple[float, ...]

    def accepts(self, span: Column) -> Column:
        said = (F.when(F.shiftright(span["votes"], i).bitwiseAND(F.lit(1)) == 1, w).otherwise(0.0)
                for i, w in enumerate(self.votes))
        own = F.element_at(F.array(*map(F.lit, self.kinds)), span["kind"] + 1)
        return (span["kind"] < len(BASE_KINDS)) | (reduce(lambda a, b: a + b, said, own) > 0)


def estimate(counts: list[tuple[int, int, int]], rounds: int = 50) -> SpanClassifier:
    """Fit labeler reliabilities and the classifier to ``(kind, votes, count)``.

    Spans of the base kinds are known to be right. Smoothing stands in for what the corpus lacks: a
    labeler is taken to see three spans in four, and to be wrong once in twenty, until the counts say
    otherwise. A vote never speaks against a span.
    """
    kind, pattern, count = (np.array(x) for x in (zip(*counts, strict=True) if counts else ((), (), ())))
    kind, pattern = kind.astype(int), pattern.astype(int)
    said = (pattern[:, None] >> np.arange(LABELERS) & 1).astype(float)
    known = kind < len(BASE_KINDS)
    right = np.where(known, 1.0, said.mean(axis=1) if len(said) else 0.0)
    for _ in range(rounds):
        yes, no = count * right, count * (1 - right)
        hit = (yes @ said + 7.5) / (yes.sum() + 10)
        false = np.minimum((no @ said + 0.5) / (no.sum() + 10), hit / 2)
        prior = np.array([(yes[kind == k].sum() + 1) / (count[kind == k].sum() + 2) for k in range(len(KINDS))])
        odds = np.log(prior / (1 - prior))[kind] + said @ np.log(hit / false) + (1 - said) @ np.log((1 - hit) / (1 - false))
        right = np.where(known, 1.0, 1 / (1 + np.exp(-odds)))
    # The classifier starts from the odds that the reliabilities imply and is refined on the labels.
    inputs = np.hstack([said, np.eye(len(KINDS))[kind]])
    start = np.concatenate([np.log(hit / false) - np.log((1 - hit) / (1 - false)),
                            np.log(prior / (1 - prior)) + np.log((1 - hit) / (1 - false)).sum()])
    weights, total = start.copy(), max(1.0, float(count.sum()))
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-inputs @ weights))
        weights -= 0.5 * (inputs.T @ (count * (guess - right)) / total + 0.01 * (weights - start))
    return SpanClassifier(tuple(weights[:LABELERS].tolist()), tuple(weights[LABELERS:].tolist()))


def learn(found: DataFrame) -> SpanClassifier:
    """Fit the classifier to all candidates in a column ``found``."""
    seen = found.select(F.explode("found").alias("span")).groupBy("span.kind", "span.votes").count()
    return estimate([tuple(r) for r in seen.collect()])


def _named(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every whole text: counts of the base kinds and all spans.

    Spans are written ``kind:start:end`` in code points, the end exclusive, by kind in the order of
    ``KINDS``, then by place. ``base_sha256`` is the SHA-256 of the base kinds' spans alone. A null or
    empty text has none. Spans of different kinds may overlap.
    """
    text = F.coalesce("text", F.lit(""))
    found = stored(docs.select("doc_id", candidates(text).alias("found")), "personal-data")
    model = learn(found)
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == KINDS.index(kind))).cast("bigint")
    base = F.filter("found", lambda s: s["kind"] < len(BASE_KINDS))
    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(_named(base), 256).alias("base_sha256"), _named(F.filter("found", model.accepts)).alias("spans"))


def _without(text: Column, spans: Column) -> Column:
    """The text with its spans replaced by their kinds.

    Parts are cut from short chunks, as finding a place in a long text means counting up to it.
    """
    tags = F.array(*(F.lit(f"<{kind.upper()}>") for kind in KINDS))
    shown = F.filter(running(
        F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"]))), F.lit(0),
        lambda at, s: F.greatest(at, s["end"]),
        lambda at, s: F.struct(at.alias("after"), s["start"].alias("start"), s["kind"].alias("kind")),
        "struct<after:int,start:int,kind:int>"), lambda s: s["start"] >= s["after"])

    def joined(chunks: Column) -> Column:
        def part(start: Column, end: Column) -> Column:
            first = F.floor(start / CHUNK_CHARS).cast("int")
            near = F.slice(chunks, first + 1, F.floor(end / CHUNK_CHARS).cast("int") - first + 1)
            return F.substring(F.array_join(near, ""), start % CHUNK_CHARS + 1, end - start)

        kept = F.transform(shown, lambda s: F.concat(part(s["after"], s["start"]), F.element_at(tags, s["kind"] + 1)))
        return F.concat(F.array_join(kept, ""), part(F.array_max(F.transform(spans, lambda s: s["end"])), F.length(text)))

    cut = bind(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK_CHARS}}}"), F.lit(0)), joined)
    return F.when(F.size(spans) > 0, cut).otherwise(text)


def redacted(docs: DataFrame) -> DataFrame:
    """The same rows with every span replaced by its kind, as in ``<EMAIL>``; ``n_chars`` follows.

    Where spans overlap, the first one's name stands for the stretch that they cover. Null and empty texts
    stay as they are.
    """
    found = stored(docs.select(
        F.struct(*docs.columns).alias("doc"), candidates(F.coalesce("text", F.lit(""))).alias("found")), "personal-data")
    model = learn(found)
    changed = found.select("doc", bind(F.filter("found", model.accepts), lambda spans: _without(F.col("doc.text"), spans)).alias("text"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return changed.select(*(new.get(name, F.col("doc")[name]).alias(name) for name in docs.columns))
