"""Find and redact personal data with DataFrame functions only.

Strict patterns with their checks (digits, address parts, Luhn) find e-mail
addresses, IP addresses, card numbers and phone numbers; these spans always
count. Looser patterns propose more, such as ``name (at) host (dot) org`` or
a phone number without its plus sign; they may overlap. Boosted trees judge
the proposals by their format and context. They learn from strict spans
rewritten in such looser forms, each in its place, against the proposals that
no strict span confirms. These hold the personal data looked for as well as
other text, so being frequent among them doesn't speak against a proposal, only
being rare among rewritten spans does. For each kind, scores count down to where
rewritten spans are rarer than ``LEAST_RATIO`` allows, and only for proposals
that pass the checks that hold in any form. All proposals teach the trees and set
these least scores; the trees are few and shallow and see how a proposal is
written, not its names and numbers, so they can't learn single ones by heart.
With too few examples nothing is added.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.columns import keeping_columns
from skyledger.session import staged

KINDS = ["email", "ip", "card", "phone"]

#: Runs are possessive, and begin only where a run begins or the last match ended, so that long runs take linear time.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

LOOSE = {
    "email": r"(?i)(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+(?:@| ?[\[(]at[\])] ?)[A-Za-z0-9-]{1,63}+"
             r"(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]{1,63}+){1,5}",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:[.,] ?[0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9A-Za-z])[0-9](?:[ ./-]{0,2}[0-9]){12,18}+(?![0-9A-Za-z])",
    # Also takes keys and hashes, which the trees must tell apart.
    "phone": r"[+(]?[0-9](?:[ ()./-]{0,2}[0-9]|(?<=[0-9a-f])[a-f]){8,14}+",
}

#: Characters of context before and after a proposal.
CONTEXT = 24
HINTS = r"(?i)mail|phone|tel|call|fax|card|visa|pay|address|server|host|contact"

#: The least proposals of either label that trees are learned from.
LEAST_EXAMPLES = 50
#: Spans are rewritten in so many forms.
FORMS = 4
#: The least share of rewritten spans with about the same score, against that of the other proposals. All personal data
#: of a table may be written in one form, and at least half of what is added should be personal data.
LEAST_RATIO = 1 / (2 * FORMS)

SPAN = "struct<start:int,kind_no:int,stop:int,kind:string>"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a digit string's check digit is right: every second digit from the right counts double."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d >= "5", 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        part = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return match.rlike(rf"^{part}(\.{part}){{3}}$")
    if kind == "card":
        return _luhn(_digits(match))
    if kind == "phone":
        return F.length(_digits(match)).between(10, 15)
    return F.lit(True)


def _find(text: Column, kind: str, pattern: str) -> Column:
    """(start, kind_no, stop, kind, match) of a pattern's matches: what lies between them gives their places."""
    matches = F.regexp_extract_all(text, F.lit(pattern), 0)
    state_type = "struct<at:int,found:array<struct<start:int,kind_no:int,stop:int,kind:string,match:string>>>"

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        stop = start + F.length(pair["match"])
        found = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind_no"), stop.alias("stop"),
                         F.lit(kind).alias("kind"), pair["match"].alias("match"))
        return F.struct(stop.alias("at"), F.concat(state["found"], F.array(found)).alias("found")).cast(state_type)

    pairs = F.zip_with(F.slice(F.split(text, pattern, -1), 1, F.size(matches)), matches,
                       lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    start = F.struct(F.lit(0).alias("at"), F.array().alias("found")).cast(state_type)
    return F.when(text.rlike(pattern), F.aggregate(pairs, start, step)["found"]).otherwise(start["found"])


def find_spans(documents: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """(id, base, proposals): strict spans, and loose ones with their context; null texts have neither."""
    text = F.coalesce("text", F.lit(""))

    def checked(kind: str) -> Column:
        return F.filter(_find(text, kind, STRICT[kind]), lambda m: _valid(kind, m["match"]))

    base = [checked(kind) for kind in KINDS]
    loose = [_find(text, k, p) for k, p in LOOSE.items()]
    found = documents.select(F.col(id_column).alias("id"), text.alias("text"),
                             F.concat(*base).alias("base"), F.concat(*loose).alias("loose"))
    context = F.transform("loose", lambda m: m.withField(
        "before", F.substring("text", F.greatest(m["start"] - CONTEXT, F.lit(0)) + 1,
                              F.least(m["start"], F.lit(CONTEXT)))).withField(
        "after", F.substring("text", m["stop"] + 1, F.lit(CONTEXT))))
    return found.select("id", F.transform("base", lambda m: m.dropFields("match")).alias("base"),
                        context.alias("proposals"))


def _loosened(kind: Column, match: Column, form: Column) -> Column:
    """A strict match as people write it to be read by people only, in one of ``FORMS`` forms."""
    def one_of(*forms: Column | str) -> Column:
        return F.element_at(F.array(*[F.lit(f) for f in forms]), form.cast("int") + 1)

    host = F.replace(F.substring_index(match, "@", -1), F.lit("."), one_of(".", " (dot) ", "[dot]", " [dot] "))
    local = F.regexp_replace(F.regexp_replace(match, r"^\+[0-9]{1,3}(?:[ .-]+|(?=\())", ""), r"^\+", "")
    return (F.when(kind == "email", F.concat(F.substring_index(match, "@", 1), one_of("(at)", " (at) ", "[at]", " [at] "), host))
            .when(kind == "ip", F.replace(match, F.lit("."), one_of(",", ", ", ". ", ". ")))
            .when(kind == "card", F.regexp_replace(_digits(match), F.lit("([0-9]{4})(?=[0-9])"),
                                                   F.concat(F.lit("$1"), one_of(".", "/", "  ", " -"))))
            .otherwise(one_of(F.substring(match, 2, 1 << 20), local, _digits(local),
                              F.ltrim(F.regexp_replace(local, "[ ().-]+", "."), F.lit(".")))))


def _sound(p: Column) -> Column:
    """Whether a proposal passes the checks of its kind that hold however it is written; a part of a key isn't a phone number."""
    kind, match = p["kind"], p["match"]
    part = match.rlike("[a-f]") | p["before"].rlike("[A-Za-z0-9]$") | p["after"].rlike("^[A-Za-z0-9]")
    return (F.when(kind == "ip", _valid("ip", F.regexp_replace(match, "[., ]+", "."))).when(kind == "card", _valid("card", match))
            .when(kind == "phone", ~part).otherwise(True))


def _features(proposals: DataFrame) -> DataFrame:
    match, digits = F.col("p.match"), F.length(_digits(F.col("p.match")))
    # The longest run of marks is the same for long and short names and for hosts of any number of parts.
    marks = F.array_max(F.transform(F.split(match, "[A-Za-z0-9]+"), F.length))
    values = {
        "kind": F.col("p.kind_no"), "digits": digits, "share": digits / F.length(match),
        "marks": marks, "sound": _sound(F.col("p")).cast("int"), "groups": F.size(F.split(match, "[^0-9]+")),
        "repeated": (F.size(F.array_distinct(F.split(_digits(match), ""))) < 4).cast("int"),
        "after_letter": F.col("p.before").rlike(r"[\p{L}0-9_=]$").cast("int"),
        "hint": F.col("p.before").rlike(HINTS).cast("int"), "before_letter": F.col("p.after").rlike(r"^[\p{L}0-9_=]").cast("int"),
    }
    named = proposals.withColumns({f"f_{k}": v.cast("double") for k, v in values.items()})
    return VectorAssembler(inputCols=[f"f_{k}" for k in values], outputCol="features").transform(named)


def _score() -> Column:
    return vector_to_array("probability")[1]


def _fit(proposals: DataFrame) -> tuple[GBTClassificationModel, list[float]]:
    """Trees learned from all proposals, and for each kind the least score that counts, set by all of them too."""
    form = F.pmod(F.xxhash64("id", "p.start"), F.lit(FORMS))
    written = F.when(F.col("label") == 1, _loosened(F.col("p.kind"), F.col("p.match"), form))
    examples = proposals.select("label", F.col("p").withField("match", F.coalesce(written, F.col("p.match"))).alias("p"))
    examples = staged(_features(examples).select("features", "label", F.col("p.kind_no").alias("kind_no")))
    # In each kind both sides weigh the same, however many there are of either.
    sizes = examples.groupBy("kind_no", "label").agg((1000 / F.count(F.lit(1))).alias("weight"))
    model = GBTClassifier(maxIter=10, maxDepth=3, seed=1, weightCol="weight").fit(
        examples.join(F.broadcast(sizes), ["kind_no", "label"]))
    scored = (model.transform(examples).groupBy("kind_no", F.round(_score(), 2).alias("score"))
              .agg(F.sum("label").alias("spans"), F.sum(1 - F.col("label")).alias("others")).collect())
    return model, [_threshold([(r.score, r.spans, r.others) for r in scored if r.kind_no == k]) for k in range(len(KINDS))]


def _threshold(scored: list[tuple[float, float, float]]) -> float:
    """The least score that counts, from the numbers of rewritten spans and of other proposals at each score."""
    n_spans, n_others = sum(h[1] for h in scored), max(sum(h[2] for h in scored), 1)
    threshold, spans, others = 2.0, 0.0, 0.0  # no score reaches 2
    for score, more_spans, more_others in sorted(scored, reverse=True) if n_spans else ():  # at most 101 scores
        spans, others = spans + more_spans, others + more_others
        if spans + others >= LEAST_EXAMPLES or score == min(scored)[0]:
            if spans / n_spans < LEAST_RATIO * others / n_others:
                break
            threshold, spans, others = score - 0.005, 0.0, 0.0
    return threshold


def personal_spans(documents: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """(id, base, spans): strict spans, and these with the added ones, each by start and kind.

    A span has start, kind_no, stop and kind; places are in code points, the stop
    is exclusive. Rows that share an id share what is added, so ids should be unique.
    """
    found = staged(find_spans(documents, id_column))
    exact = F.exists("base", lambda b: (b["start"] == F.col("p.start")) & (b["stop"] == F.col("p.stop")) & (
        b["kind_no"] == F.col("p.kind_no")))
    confirmed = F.exists("base", lambda b: (b["start"] < F.col("p.stop")) & (F.col("p.start") < b["stop"]))
    proposals = found.select("id", F.explode("proposals").alias("p"), "base").select(
        "id", "p", F.when(exact, 1.0).when(~confirmed, 0.0).alias("label")).where("label is not null")
    counts = {r.label: r["count"] for r in proposals.groupBy("label").count().collect()}
    extra = None
    if min(counts.get(0.0, 0), counts.get(1.0, 0)) >= LEAST_EXAMPLES:
        model, thresholds = _fit(proposals)
        least = F.element_at(F.array(*[F.lit(t) for t in thresholds]), F.col("p.kind_no") + 1)
        span = F.struct("p.start", "p.kind_no", "p.stop", "p.kind")
        extra = (model.transform(_features(proposals.where("label = 0"))).where((_score() >= least) & (F.col("f_sound") == 1))
                 .groupBy("id").agg(F.collect_set(span).alias("extra")))
    spans = found.select("id", "base")
    spans = spans.withColumn("extra", F.array().cast(f"array<{SPAN}>")) if extra is None else spans.join(extra, "id", "left")
    return spans.select(F.col("id").alias(id_column), F.array_sort("base").alias("base"), F.array_sort(
        F.concat("base", F.coalesce("extra", F.array().cast(f"array<{SPAN}>")))).alias("spans"))


def redact(documents: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The documents, same columns, with each span of personal data replaced by its kind in brackets.

    Overlapping spans become one, named after the first. Null texts stay null.
    """
    text = F.col("text")
    done = F.aggregate("_spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), lambda s, m: F.when(
        m["start"] >= s["at"], F.struct(m["stop"].alias("at"), F.concat(
            s["out"], text.substr(s["at"] + 1, m["start"] - s["at"]), F.lit("["), F.upper(m["kind"]), F.lit("]")).alias("out"))
        ).otherwise(F.struct(F.greatest(s["at"], m["stop"]).alias("at"), s["out"].alias("out"))))
    cut = F.concat(done["out"], text.substr(done["at"] + 1, F.length(text)))

    def change(docs: DataFrame) -> DataFrame:
        spans = personal_spans(docs, id_column).where(F.size("spans") > 0).select(
            F.col(id_column).alias("_id"), F.col("spans").alias("_spans")).dropDuplicates(["_id"])
        return docs.join(spans, F.col(id_column) == F.col("_id"), "left").withColumn(
            "text", F.when(F.col("_spans").isNull(), text).otherwise(cut))

    return keeping_columns(documents, [id_column, "text"], change)
