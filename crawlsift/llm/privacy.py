"""Personal data: patterns, and terms that give a protected entity away.

Everything here is built-in Spark expressions. E-mail and IP addresses, card and phone numbers are found
by pattern; each distinct value is a protected entity. A term discloses an entity when seeing the term
says nearly as much as seeing the entity itself: their pointwise mutual information over the corpus,
as a share of the entity's information content, reaches a threshold (Sanchez and Batet, "C-sanitized",
2016). It must also make the entity likelier than not, whatever the size of the corpus. Such terms are removed wherever they stand in a document that holds the entity. Terms and
entities count as seen together if one text holds both, however far apart; copies of a text count once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsift.llm.steps import stored

_BYTE = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


@dataclass(frozen=True)
class Kind:
    """A kind of personal data. ``hint`` is a cheap test that any text with a match passes."""

    name: str
    hint: str
    pattern: str


#: The patterns are possessive and start only where a run starts, which gives the same leftmost matches
#: in linear time on very long runs.
KINDS = (
    Kind("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    Kind("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    Kind("card", r"[0-9](?:[ -]?[0-9]){12}", r"[0-9](?:[ -]?[0-9])++"),
    Kind("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]"),
)
_SPAN = "array<struct<start:int,end:int,value:string,context:string>>"

_BLOCK = 256


def _passes_luhn(digits: Column) -> Column:
    def weighed(i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + weighed(i)) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(f"^0*{_BYTE}(?:\\.0*{_BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), _passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _checked(kind: str) -> Callable[[Column], Column]:
    return lambda span: _valid(kind, span["value"])


def _each(kinds: list[str], make: Callable[[str, Column], Column]) -> Column:
    """``make(kind, span)`` for the spans of all kinds, in one array."""

    def of(kind: str) -> Column:
        return F.transform(kind, lambda span: make(kind, span))

    return F.concat(*[of(kind) for kind in kinds])


def _located(pieces: Column, values: Column, reach: int = 0) -> Column:
    """Matches with their places: what stands between them and the matches make up the whole text.

    ``context`` has up to ``reach`` characters on either side, not past the neighbouring matches.
    """
    none = F.array().cast(_SPAN)

    def one(done: Column, match: Column) -> Column:
        begin = done["at"] + F.length(match["before"])
        end = begin + F.length(match["value"])
        context = F.concat_ws(" ", F.substring(match["before"], -reach, reach), F.substring(match["after"], 1, reach))
        span = F.struct(begin.alias("start"), end.alias("end"), match["value"].alias("value"), context.alias("context"))
        return F.struct(end.alias("at"), F.array_append(done["spans"], span).alias("spans"))

    def some(done: Column, block: Column) -> Column:
        def joined(found: Column) -> Column:
            return F.struct(found["at"].alias("at"), F.array_append(done["spans"], found["spans"]).alias("spans"))

        return F.aggregate(block, F.struct(done["at"].alias("at"), none.alias("spans")), one, joined)

    n = F.size(values)
    around = F.zip_with(F.slice(pieces, 1, n), F.slice(pieces, 2, n), lambda before, after: F.struct(before.alias("before"), after.alias("after")))
    matches = F.zip_with(around, values, lambda a, value: F.struct(a["before"].alias("before"), a["after"].alias("after"), value.alias("value")))
    # appending copies an array, so matches are taken in blocks
    blocks = F.transform(F.sequence(F.lit(0), F.floor((n - 1) / _BLOCK).cast("int")), lambda b: F.slice(matches, b * _BLOCK + 1, _BLOCK))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))
    return F.aggregate(blocks, start, some, lambda done: F.flatten(done["spans"]))


def with_pattern_spans(rows: DataFrame, reach: int = 0) -> DataFrame:
    """``rows`` (with a column text) and one column of valid spans for each kind."""
    for kind in KINDS:
        hint = F.contains("text", F.lit(kind.hint)) if kind.hint == "@" else F.col("text").rlike(kind.hint)
        rows = rows.withColumn(f"_{kind.name}", F.when(hint, F.regexp_extract_all("text", F.lit(kind.pattern), F.lit(0))))
    for kind in KINDS:
        values = F.col(f"_{kind.name}")
        found = F.when(F.size(values) > 0, F.filter(_located(F.split("text", kind.pattern, -1), values, reach), _checked(kind.name)))
        rows = rows.withColumn(kind.name, F.coalesce(found, F.array().cast(_SPAN)))
    return rows.drop(*[f"_{kind.name}" for kind in KINDS])


_TERM = "[\\p{L}][\\p{L}'-]*"
#: So many texts with a term but without the entity are assumed besides those seen. A word that stands in
#: one text only then leaves that text's entities unlikely.
_UNSEEN = 2
_LIKELY = 0.5


def _terms(text: Column) -> Column:
    """The different words of a text, without those in its addresses."""
    plain = F.when(F.contains(text, F.lit("@")), F.regexp_replace(text, KINDS[0].pattern, " ")).otherwise(text)
    return F.array_distinct(F.regexp_extract_all(F.lower(plain), F.lit(_TERM), F.lit(0)))


def _holds_entity() -> Column:
    return F.expr(" + ".join(f"size({k.name})" for k in KINDS) + " > 0")


def _holders(spans: DataFrame) -> DataFrame:
    """(print, entities, terms) for every different text that holds a protected entity; ``print`` names the text."""
    entities = F.array_distinct(_each([k.name for k in KINDS], lambda kind, s: F.concat(F.lit(kind + ":"), F.lower(s["value"]))))
    return spans.filter(_holds_entity()).select("print", entities.alias("entities"), _terms(F.col("text")).alias("terms")).dropDuplicates(["print"])


def disclosing_terms(texts: DataFrame, holders: DataFrame, threshold: float) -> DataFrame:
    """(print, terms): the terms of a text that give one of its entities away, from all texts and those with entities."""
    words = texts.dropDuplicates(["print"]).select(F.explode(_terms(F.col("text"))).alias("term"))
    n_term = stored(words.groupBy("term").agg(F.count("*").alias("n_term")), "privacy-terms")
    mentions = holders.select("print", F.explode("entities").alias("entity"))
    # entities that stand in the same texts have the same terms, so they are judged as one
    places = F.xxhash64(F.count("*"), F.bit_xor("print"), F.bit_xor(F.xxhash64("print")))
    of_entity = mentions.groupBy("entity").agg(places.alias("places"), F.count("*").alias("n_entity"))
    placed = stored(mentions.join(of_entity, "entity").select("print", "places", "n_entity").distinct(), "privacy-places")
    pairs = placed.join(holders.select("print", "terms"), "print").select("print", "places", "n_entity", F.explode("terms").alias("term"))
    together = pairs.groupBy("places", "n_entity", "term").agg(F.count("*").alias("n_both"))
    share = F.col("n_entity") / F.lit(texts.select("print").distinct().count())
    given_term = (F.col("n_both") + _UNSEEN * share) / (F.col("n_term") + _UNSEEN)
    telling = together.join(n_term, "term").filter((share < 1) & (given_term >= _LIKELY) & (F.log(given_term / share) >= -threshold * F.log(share)))
    telling = stored(telling.select("places", "term"), "privacy-telling")
    return pairs.join(telling, ["places", "term"]).groupBy("print").agg(F.array_sort(F.collect_set("term")).alias("terms"))


def found(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", reach: int = 60, threshold: float = 0.9, carry: bool = False
) -> DataFrame:
    """One row per document: doc_id, text, email, ip, card, phone and term, each an array of (start, end, value, context).

    Places count code points, with the end exclusive; ``context`` has ``reach`` characters on either side.
    Patterns give the first four; ``term`` has the words anywhere in the document that disclose one of its
    entities, with at least ``threshold`` of its information. Null texts are empty and hold
    nothing; null ids and repeated rows are treated like any others. With ``carry``, ``row`` has the input row.
    """
    extra = [F.struct(*[docs[c] for c in docs.columns]).alias("row")] if carry else []
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"), *extra)
    spans = with_pattern_spans(rows.withColumn("print", F.xxhash64("text")), reach)
    holders = stored(_holders(spans), "privacy-holders")
    by_text = stored(disclosing_terms(rows.select(F.xxhash64("text").alias("print"), "text"), holders, threshold), "privacy-terms-of-texts")
    # texts without an entity have no such terms, and needn't be shuffled
    others = spans.filter(~_holds_entity()).withColumn("terms", F.lit(None).cast("array<string>"))
    joined = spans.filter(_holds_entity()).join(by_text, "print", "left").unionByName(others)
    one_of = F.concat(F.lit("(?iu)(?<![\\p{L}'-])(?:"), F.array_join("terms", "|"), F.lit(")(?![\\p{L}'-])"))
    joined = joined.withColumn("one_of", one_of).withColumn("values", F.when(F.col("terms").isNotNull(), F.regexp_extract_all("text", F.col("one_of"), F.lit(0))))
    term = F.when(F.size("values") > 0, _located(F.split("text", F.col("one_of"), -1), F.col("values")))
    return joined.withColumn("term", F.coalesce(term, F.array().cast(_SPAN))).drop("print", "terms", "one_of", "values")


def span_list(kinds: list[str]) -> Column:
    """kind:start:end for every span, by kind as listed and then by place, joined by commas."""
    return F.array_join(_each(kinds, lambda kind, s: F.concat_ws(":", F.lit(kind), s["start"].cast("string"), s["end"].cast("string"))), ",")


def sanitised(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """``docs`` with every span generalised to its kind, such as [email]; other columns stay as they are."""
    kinds = [k.name for k in KINDS] + ["term"]
    spans = F.array_sort(_each(kinds, lambda kind, s: F.struct(s["start"].alias("start"), (-s["end"]).alias("last"), F.lit(f"[{kind}]").alias("sign"))))
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, span: Column) -> Column:
        end = -span["last"]
        text = F.concat(done["out"], F.substring("text", done["at"] + 1, span["start"] - done["at"]), span["sign"])
        inside = span["start"] < done["at"]  # overlaps what is already replaced
        return F.struct(F.greatest(done["at"], end).alias("at"), F.when(inside, done["out"]).otherwise(text).alias("out"))

    clean = F.aggregate("spans", begin, step, lambda done: F.concat(done["out"], F.substring("text", done["at"] + 1, F.length("text"))))
    rows = found(docs, id_col, text_col, carry=True, **settings).withColumn("spans", spans)
    text = F.when(F.size("spans") > 0, clean).otherwise(F.col(f"row.{text_col}"))
    return rows.withColumn("clean", text).select(*[F.col("clean").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])
