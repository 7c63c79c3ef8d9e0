"""Finding and masking secrets in texts with column expressions.

Patterns find assigned passwords and tokens, cloud access keys and long hex
strings. Two character Markov models find the rest: a long run of letters and
digits counts as a secret if a model of random strings explains it much better
than a model of ordinary identifiers. Both are trained from labelled samples.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGNED = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8)
ACCESS_KEY = (r"(AKIA)([A-Z0-9]+)", 12)
LONG_HEX = r"[0-9a-f]{32,}+"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
#: Codes from '+' to 'z' cover every character of a candidate.
FIRST_CODE, CODES = 43, 80
#: Total log-likelihood ratio, in nats, from which a candidate is a secret.
LEAST_RATIO = 30.0
#: How many pairs the shares of kinds of characters weigh as much as.
PRIOR = 400.0
#: Spans are gathered in pages of this many, so that a text with very many is not copied for each.
PAGE = 256
SPANS = "array<struct<start:int,rank:int,stop:int>>"

#: Parts of ordinary identifiers, joined in the usual ways to make samples.
PARTS = ("user account order item price total count index value result request response client server session "
         "config handler manager service table column record message event stream batch window product report "
         "image file path name type list array string number update delete insert create select from with where "
         "international communication development implementation characteristics responsibility").split()
#: Parts of long words in several languages, joined to make more samples.
WORD_PARTS = ("arbeits versicherungs gesellschaft wirtschafts zeitung schluss bezirks verordnung kranken haus "
              "verkeers ongeval lucht haven kinder boerderij arbeids onderzoek jarnvags station samhalls "
              "tieto kone yhdistys kirjasto lento kentta constitution electro magnetique rapidement "
              "administrativa mente desenvolvimento conhecimento psychological micro scopic thyroid").split()


def samples() -> Iterator[tuple[str, int]]:
    """Made-up labelled samples: random strings (1) and ordinary text (0), which
    are identifiers, paths, long words, dates, numbers, UUIDs, ruled lines
    and repeated or ordered letters.

    Short hex strings count as ordinary, since most name versions and rows; the
    patterns find the long ones.
    """
    upper, digits = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    alphabets = (upper + digits, upper.lower() + digits, upper + upper.lower() + digits, upper + upper.lower() + digits + "+/",
                 upper + upper.lower() + digits + "-_")
    for i, letters in product(range(1000), alphabets):
        digest = hashlib.sha512(f"{i} {letters}".encode()).digest()[:40]
        yield "".join(letters[b % len(letters)] for b in digest), 1
    for i, (a, b) in enumerate(product(PARTS, PARTS)):
        c = PARTS[i % 7]
        yield from ((f"{a}_{b}_{c}", 0), (f"{a}{b.title()}{c.title()}", 0), (f"/{a}/{b}/{c}-{i % 100}", 0),
                    (f"{a}-{b}-{c}", 0), (f"{a}{b}{c}".upper(), 0), (f"{a}{b}{c}", 0), (f"{a}_{b}_{c}".upper(), 0),
                    (f"{a.title()}/{b.title()}_{i % 1000}/{c}", 0))
    for a, b in product(WORD_PARTS, WORD_PARTS):
        yield from ((f"{a}{b}", 0), (f"{a}{b}".title(), 0), (f"{a}{b}".upper(), 0))
    for i in range(1000):
        yield f"{2000 + i % 30}-{i % 12 + 1:02}-{i % 28 + 1:02}-{i * 7919 % 100000000:012}", 0
        digest = hashlib.md5(str(i).encode()).hexdigest()
        yield str(int(digest, 16))[:24], 0
        yield digest[:28], 0
        uuid = "-".join((digest[:8], digest[8:12], digest[12:16], digest[16:20], digest[20:]))
        yield from ((uuid, 0), (uuid.upper(), 0))
    for line, _ in product(("-", "=", "_", "+", "/", "-=", "+-", "=-=_", *upper, *upper.lower(), upper, upper.lower()), range(20)):
        yield (line * 80)[:80], 0


def log_ratios(labelled: Iterable[tuple[str, int]]) -> list[float]:
    """For every pair of characters, the log of how much likelier the second
    follows the first in random strings than in ordinary ones.

    Both models fall back alike on the kind of the characters (capital, small,
    digit or sign) where they have seen few pairs; a sign after a sign that
    neither has seen counts for neither.
    """
    kind = [3 if not chr(c + FIRST_CODE).isalnum() else 2 if chr(c + FIRST_CODE).isdigit() else int(chr(c + FIRST_CODE).islower())
            for c in range(CODES)]
    pairs, after = ([Counter(), Counter()] for _ in range(2))
    kinds, after_kind = ([Counter(), Counter()] for _ in range(2))
    for text, label in labelled:
        codes = [ord(c) - FIRST_CODE for c in text]
        pairs[label].update(zip(codes, codes[1:]))
    for label in (0, 1):
        for (a, b), n in pairs[label].items():
            after[label][a] += n
            kinds[label][kind[a], kind[b]] += n
            after_kind[label][kind[a]] += n

    def chance(label: int, a: int, b: int) -> float:
        share = (kinds[label][kind[a], kind[b]] + 1) / (after_kind[label][kind[a]] + 4) / kind.count(kind[b])
        return (pairs[label][a, b] + PRIOR * share) / (after[label][a] + PRIOR)

    return [0.0 if kind[a] == kind[b] == 3 and not pairs[0][a, b] and not pairs[1][a, b]
            else round(math.log(chance(1, a, b) / chance(0, a, b)), 4) for a, b in product(range(CODES), repeat=2)]


def _matches(text: Column, pattern: str, kind: str, keep: Callable[[Column], Column] | None = None, group: int = 0) -> Column:
    """Spans (start, rank, stop) of a pattern's non-overlapping matches, in code
    points; only those whose ``group`` passes ``keep``."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("whole"), value.alias("value"))

    def add(done: Column, m: Column) -> Column:
        start = done["at"] + F.length(m["gap"])
        stop = start + F.length(m["whole"])
        span = F.array(F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), stop.alias("stop")))
        kept = m["whole"].isNotNull() & (keep(m["value"]) if keep else F.lit(True))
        full = F.size(done["page"]) >= PAGE
        return F.when(kept, F.struct(stop.alias("at"), F.when(full, span).otherwise(F.concat(done["page"], span)).alias("page"),
                                     F.when(full, F.concat(done["pages"], F.array(done["page"]))).otherwise(done["pages"]).alias("pages"))
                      ).otherwise(F.struct(F.coalesce(stop, start).alias("at"), done["page"].alias("page"), done["pages"].alias("pages")))

    zero = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("page"), F.array().cast(f"array<{SPANS}>").alias("pages"))
    spans = F.aggregate(found, zero, add, lambda done: F.concat(F.flatten(done["pages"]), done["page"]))
    return F.when(F.regexp_like(text, F.lit(pattern)), spans).otherwise(F.array().cast(SPANS))


def base_spans(text: Column) -> Column:
    """Spans (start, rank, stop) that the patterns find, in order."""
    def long(least: int) -> Callable[[Column], Column]:
        return lambda value: F.length(value) >= least

    return F.sort_array(F.concat(_matches(text, ASSIGNED[0], "assign", long(ASSIGNED[1]), 2),
                                 _matches(text, ACCESS_KEY[0], "access", long(ACCESS_KEY[1]), 2),
                                 _matches(text, LONG_HEX, "hex")))


def random_spans(text: Column, ratios: list[float]) -> Column:
    """Spans of long runs that look random to the Markov models."""
    table = F.from_json(F.lit(str(ratios)), "array<double>")

    def random(run: Column) -> Column:
        codes = F.transform(F.split(run, ""), lambda c: F.ascii(c) - FIRST_CODE)
        pairs = F.arrays_zip(F.slice(codes, 1, F.size(codes) - 1).alias("a"), F.slice(codes, 2, F.size(codes)).alias("b"))
        return F.aggregate(pairs, F.lit(0.0), lambda s, p: s + F.get(table, p["a"] * CODES + p["b"])) >= LEAST_RATIO

    return _matches(text, CANDIDATE, "random", random)


def with_secrets(docs: DataFrame, labelled: Iterable[tuple[str, int]] | None = None) -> DataFrame:
    """(doc, base, spans): each row of ``docs`` as a struct, the spans that the
    patterns find in its ``text``, and all spans.

    A span has start, rank (its place in ``KINDS``) and stop, counted in code points.
    The models add only spans that overlap no other. Null texts count as empty.
    ``labelled`` holds training samples (text, 1 if random else 0).
    """
    ratios = log_ratios(labelled if labelled is not None else samples())
    text = F.coalesce("doc.text", F.lit(""))
    found = docs.select(F.struct("*").alias("doc")).select("doc", base_spans(text).alias("base"),
                                                           random_spans(text, ratios).alias("random"))
    apart = F.filter("random", lambda r: ~F.exists("base", lambda b: (b["start"] < r["stop"]) & (r["start"] < b["stop"])))
    return found.select("doc", "base", F.sort_array(F.concat("base", apart)).alias("spans"))


def _listed(spans: str) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["stop"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document the number of secrets of each kind and where they are."""
    def count(kind: str) -> Column:
        rank = KINDS.index(kind)
        return F.size(F.filter("base", lambda s: s["rank"] == rank)).cast("long").alias(f"n_{kind}")

    return with_secrets(docs.select("doc_id", "text")).select(
        "doc.doc_id", count("assign"), count("access"), count("hex"), F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("spans").alias("spans"))


def without_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask`` and ``n_chars``,
    where there is such a column, set to the new length. No row is dropped."""
    text = F.col("doc.text")

    def cut(done: Column, s: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        return F.when(s["start"] >= done["at"], F.struct(s["stop"].alias("at"), F.concat(done["out"], gap, F.lit(mask)).alias("out"))
                      ).otherwise(F.struct(F.greatest(done["at"], s["stop"]).alias("at"), done["out"].alias("out")))

    masked = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut,
                         lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    fields = {c: F.col("doc")[c] for c in docs.columns}
    fields["text"] = F.when(F.size("spans") > 0, masked).otherwise(text)
    if "n_chars" in fields:
        fields["n_chars"] = F.when(F.size("spans") > 0, F.length(masked)).otherwise(fields["n_chars"]).cast(docs.schema["n_chars"].dataType)
    return with_secrets(docs).select(*(v.alias(k) for k, v in fields.items()))


def mask_edits(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """(doc_id, text, edits): the edits that would mask the secrets, as an array of
    (start, stop, text). Secrets that overlap an earlier one are left to it."""
    def add(done: Column, s: Column) -> Column:
        apart = s["start"] >= done["at"]
        edit = F.struct(s["start"].alias("start"), s["stop"].alias("stop"), F.lit(mask).alias("text"))
        return F.struct(F.when(apart, s["stop"]).otherwise(done["at"]).alias("at"),
                        F.when(apart, F.concat(done["edits"], F.array(edit))).otherwise(done["edits"]).alias("edits"))

    none = F.array().cast("array<struct<start:int,stop:int,text:string>>")
    edits = F.aggregate("spans", F.struct(F.lit(0).alias("at"), none.alias("edits")), add, lambda done: done["edits"])
    return with_secrets(docs.select("doc_id", "text")).select("doc.doc_id", "doc.text", edits.alias("edits"))
