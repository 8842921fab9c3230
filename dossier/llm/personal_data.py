"""Find personal data by its form, then by the words that usually introduce it.

Four kinds have a form of their own: e-mail addresses, IP addresses, payment cards and phone
numbers. These finds are the seeds of a bootstrap. The labels in front of them ("phone:",
"account =") become lexical patterns; a pattern that introduces known instances nearly every
time is trusted; what trusted patterns introduce becomes known in turn, whatever its form. Once no
further pattern is trusted, the trusted ones yield identifiers that no form describes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.plans.lineage import cut_lineage

# The patterns begin only where a run of their characters begins and never give back what they
# took, so a long run of letters or digits costs one pass. They match what the plain forms match.
EMAIL = (
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Any token with a digit in it may be an identifier, together with the groups of digits that follow
# it: "(212) 555-0143", "020 7946 0958". Addresses, dates and times that follow are no such groups.
_OTHER = r"[0-9]++(?:\.[0-9]++){3}|[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9-])|[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}(?![0-9])"
_GROUP = rf"(?:\([0-9]++\)|(?!{_OTHER})[0-9]++(?:[.-][0-9]++)*+)(?![A-Za-z_@%+]|[.:-][0-9A-Za-z])"
TOKEN = (
    r"(?<![0-9A-Za-z_.-])(?:\([0-9]++\)|(?=[A-Za-z_.-]*+[0-9])[0-9A-Za-z_.-]++)"
    rf"(?:(?<=[0-9)])[\x20.-]?{_GROUP})*+"
)

_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
KINDS = ("email", "ip", "card", "phone")
LEARNED = "id"

# A label and its separator, at the end of what stands before an instance.
LABEL = r"(\p{L}[\p{L}.-]*) ?[:=#] ?[\"']?$"
LABEL_REACH = 60
# Matches are placed in runs of this length, since each one placed copies those before it in its run.
RUN_MATCHES = 256

MIN_DIGITS = 5
MIN_KNOWN = 5
MIN_SHARE = 0.8


def _digits(value: Column) -> Column:
    return F.length(F.regexp_replace(value, "[^0-9]", ""))


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")
    if kind == "card":
        return _digits(value).between(16, 19) & F.call_function("luhn_check", F.regexp_replace(value, "[ -]", ""))
    if kind == "phone":
        return _digits(value).between(8, 15)
    return F.lit(True)


def _matches(text: Column, pattern: str) -> Column:
    """All matches from left to right, with code point offsets and the text just before each."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # The last gap has no match after it.
    parts = F.slice(F.arrays_zip(F.split(text, pattern, -1).alias("gap"), values.alias("value")), F.lit(1), F.size(values))

    def cut(parts: Column) -> Column:
        last = F.floor((F.size(parts) - 1) / RUN_MATCHES).cast("int")
        return F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda k: F.slice(parts, k * RUN_MATCHES + 1, F.lit(RUN_MATCHES)))

    # As the only element of an array, the parts are found once and not again for each run.
    runs = F.flatten(F.transform(F.array(parts), cut))
    length = lambda part: F.length(part["gap"]) + F.length(part["value"])
    nothing = F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")

    def add(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["gap"])
        end = begin + F.length(part["value"])
        match = F.struct(
            begin.alias("start"), end.alias("end"), part["value"].alias("value"),
            F.substring(part["gap"], -LABEL_REACH, LABEL_REACH).alias("before"),
        )
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(match)).alias("found"))

    def add_run(state: Column, run: Column) -> Column:
        end = state["at"] + F.aggregate(run, F.lit(0), lambda sum, part: sum + length(part))
        begun = F.struct(state["at"].alias("at"), run.alias("run"))
        return F.struct(end.alias("at"), F.concat(state["begun"], F.array(begun)).alias("begun"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<at:int,run:array<struct<gap:string,value:string>>>>").alias("begun"))
    begun = F.aggregate(runs, start, add_run, lambda state: state["begun"])
    placed = F.transform(
        begun,
        lambda b: F.aggregate(b["run"], F.struct(b["at"].alias("at"), nothing.alias("found")), add, lambda state: state["found"]),
    )
    return F.flatten(placed)


def _found(text: Column, kind: str, pattern: str) -> Column:
    """The valid matches of one kind; texts without its characters are not searched."""
    possible = F.contains(text, F.lit({"email": "@", "phone": "+"}.get(kind, "."))) if kind != "card" else text.rlike("[0-9]")
    empty = F.array().cast("array<struct<kind:string,start:int,end:int,value:string,label:string>>")
    spans = F.transform(
        F.filter(_matches(text, pattern), lambda m: _valid(kind, m["value"])),
        lambda m: F.struct(
            F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value"),
            F.lower(F.regexp_extract(m["before"], LABEL, 1)).alias("label"),
        ),
    )
    return F.when(possible, spans).otherwise(empty)


def find_by_form(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per row its key, the spans of the four kinds, and labelled tokens outside all of them."""
    text = F.coalesce(F.col("text"), F.lit(""))
    searched = documents.select(F.col(key).alias("doc_id"), text.alias("text"))
    patterns = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE}
    for kind in KINDS:
        searched = searched.withColumn(kind, _found(F.col("text"), kind, patterns[kind]))
    tokens = F.filter(
        F.when(F.col("text").rlike("[:=#] ?[\"']?\\(?[0-9A-Za-z_.-]*[0-9]"), _matches(F.col("text"), TOKEN)).otherwise(
            F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")
        ),
        lambda m: (_digits(m["value"]) >= MIN_DIGITS) & m["before"].rlike(LABEL),
    )
    by_form = F.concat(*KINDS)
    return searched.select(
        "doc_id",
        by_form.alias("by_form"),
        F.filter(
            F.transform(
                tokens,
                lambda m: F.struct(
                    F.lit(LEARNED).alias("kind"), m["start"].alias("start"), m["end"].alias("end"),
                    m["value"].alias("value"), F.lower(F.regexp_extract(m["before"], LABEL, 1)).alias("label"),
                ),
            ),
            lambda t: ~F.exists(by_form, lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])),
        ).alias("tokens"),
    )


def trusted_labels(found: DataFrame) -> DataFrame:
    """Labels whose instances are known nearly every time, scored until no label is added.

    The graph has an edge for each label and distinct value it introduces. A label is trusted with
    at least `MIN_KNOWN` known values that make up `MIN_SHARE` of all its values; its other values
    then become known too and vouch for further labels.
    """
    edges = cut_lineage(
        found.select(F.explode(F.concat("by_form", "tokens")).alias("s"))
        .where(F.col("s.label") != "")
        .groupBy(F.col("s.label").alias("label"), F.col("s.value").alias("value"))
        .agg(F.max(F.col("s.kind") != LEARNED).alias("known"))
    )
    before = 0
    while True:
        trusted = cut_lineage(
            edges.groupBy("label")
            .agg(F.count_if("known").alias("known_values"), F.count("*").alias("all_values"))
            .where((F.col("known_values") >= MIN_KNOWN) & (F.col("known_values") >= MIN_SHARE * F.col("all_values")))
            .select("label")
        )
        # Known values stay known, so trusted labels stay trusted.
        number = trusted.count()
        if number == before:
            return trusted
        before = number
        learned = edges.join(trusted, "label", "left_semi").select("value").distinct().withColumn("learned", F.lit(True))
        edges = cut_lineage(
            edges.join(learned, "value", "left").select(
                "label", "value", (F.col("known") | F.coalesce("learned", F.lit(False))).alias("known")
            )
        )


def _joined(spans: Column) -> Column:
    written = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    return F.array_join(written, ",")


def find(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per document with its personal data as spans (kind, start, end), end exclusive.

    Offsets count code points. Spans are ordered by kind, then by start; those learned from labels
    come last, as kind `id`. Null and empty texts have none. Repeated rows are handled each on
    their own; an empty table gives an empty result; further columns are ignored.
    """
    found = cut_lineage(find_by_form(documents, key).withColumn("_row", F.monotonically_increasing_id()))
    learned = (
        found.where(F.size("tokens") > 0)
        .select("_row", F.explode("tokens").alias("s"))
        .withColumn("label", F.col("s.label"))
        .join(trusted_labels(found), "label", "left_semi")
        .groupBy("_row")
        .agg(F.array_sort(F.collect_list(F.struct("s.start", "s.end"))).alias("_learned"))
    )
    plain = "array<struct<kind:string,start:int,end:int>>"
    by_form = F.transform("by_form", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    more = F.transform("_learned", lambda s: F.struct(F.lit(LEARNED).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.join(learned, "_row", "left").select(
        "doc_id", by_form.alias("by_form"), F.concat(by_form, F.coalesce(more, F.array().cast(plain))).alias("spans")
    )


def mask(documents: DataFrame) -> DataFrame:
    """The same rows and columns, each span of personal data in `text` replaced by `[KIND]`.

    Null texts stay null. Rows may repeat; every copy is masked alike.
    """
    spans = find(documents.select(F.xxhash64("text").alias("doc_id"), "text").where(F.col("text").isNotNull()).distinct())
    hits = spans.where(F.size("spans") > 0).select(
        F.col("doc_id").alias("_hash"), F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))).alias("_spans")
    )
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def replace(state: Column, span: Column) -> Column:
        begin = F.greatest(span["start"], state["at"])
        gap = F.substring(F.col("text"), state["at"] + 1, begin - state["at"])
        return F.struct(
            F.greatest(span["end"], state["at"]).alias("at"),
            F.concat(state["text"], gap, F.lit("["), F.upper(span["kind"]), F.lit("]")).alias("text"),
        )

    masked = F.aggregate("_spans", start, replace, lambda s: F.concat(s["text"], F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    return (
        documents.withColumn("_hash", F.xxhash64("text"))
        .join(hits, "_hash", "left")
        .withColumn("text", F.when(F.col("_spans").isNull() | F.col("text").isNull(), F.col("text")).otherwise(masked))
        .select(*documents.columns)
    )


def document_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per kind and all spans of personal data in every document of the corpus."""
    kinds = F.transform("by_form", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, other)).cast("long") for other in KINDS]
    counts = [(F.size(kinds) - others).alias(f"n_{kind}") for kind, others in zip(KINDS, counts)]
    return find(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", *counts, F.sha2(_joined(F.col("by_form")), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans")
    )
