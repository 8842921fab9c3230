"""Find benchmark questions in a corpus, also when their numbers, names or units were changed.

Texts are brought to templates: numbers, units after them and names become typed placeholders.
Runs of `WINDOW` template tokens are looked up among those of the benchmark by hash, and so are runs
of the words themselves in small letters, for copies in other case. Items of hardly any words of their
own, such as a single name or a row of numbers, count only as a whole line or text. For documents
that hold enough of an item, the values behind the placeholders are compared: a re-parameterised
question replaces each value by one other value throughout, chance matches do not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.plans.lineage import cut_lineage
from dossier.plans.skew import join_grouped

WINDOW = 5
MIN_PERCENT = 80
# An item is looked for inside texts if it has so many words, and so many that are no placeholders.
MIN_WORDS = 3
MIN_LITERALS = 2
# Benchmark windows up to this number are copied to every task; more are joined by a shuffle.
MAX_COPIED_WINDOWS = 1_000_000

# Units of measurement and currency that may follow a number.
UNITS = (
    "mm cm m km in ft yd mi mg g kg t oz lb ml cl l gal s sec min h hr hrs hours days weeks months years "
    "w kw kwh v a hz khz mhz ghz kb mb gb tb b c f k % € $ £ usd eur gbp dollars euros pounds cents "
    "meters metres kilometers kilometres miles feet inches grams kilograms liters litres degrees percent"
).split()

# Capitalised words that are no names, as they usually begin sentences and titles.
COMMON = (
    "a about after all also although among an and another any are as at because before between both but by calculate can "
    "compute consider could describe determine did do does during each either every explain few find first five for four "
    "from given had has have he her here his how however i if in into is it its last let list many more most my name next no "
    "not now of on once one only or other our over select several she should show since so solve some such suppose ten than "
    "that the their then there these they this those three through to today tomorrow two under until we were was what when "
    "where whether which while who whom whose why with without would write yes yesterday you your"
).split()

_SEPARATORS = r"[\x00-\x20 ]+"
# What stands at a word's edges is no part of it; signs that are units are.
_EDGES = "!\"&'()*+,-./:;<=>?@[\\]^_`{|}~"
_DIGITS, _SMALL = range(ord("0"), ord("9") + 1), range(ord("a"), ord("z") + 1)
_NUMBER = r"^[#$€£+-]?[0-9][0-9.,:/]*(?:st|nd|rd|th)?$"
_MEASURE = r"^[$€£]?[0-9][0-9.,]*(?:%|€|\p{Alpha}{1,3})$"


def _words(text: Column) -> Column:
    """The words of a text without the signs at their edges; signs that stand alone are none."""
    parts = F.split(F.coalesce(text, F.lit("")), _SEPARATORS, -1)
    return F.filter(F.transform(parts, lambda part: F.btrim(part, F.lit(_EDGES))), lambda word: word != "")


def _template(words: Column) -> Column:
    """Each word, or the placeholder for its type."""

    def token(bare: Column, at: Column) -> Column:
        starts_upper = (F.substring(bare, 1, 1) != F.lower(F.substring(bare, 1, 1))) & (bare != F.upper(bare))
        # The place before the first word is NULL.
        after_number = F.coalesce(F.ascii(F.get(words, at - 1)).isin(*_DIGITS), F.lit(False))
        return (
            # Most words: no number, unit or name begins with a small letter unless a number precedes it.
            F.when(F.ascii(bare).isin(*_SMALL) & ~after_number, F.lower(bare))
            .when(F.substring(F.translate(bare, "$#+-", ""), 1, 1).between("0", "9") & bare.rlike(_NUMBER), F.lit("<number>"))
            .when(F.substring(bare, 1, 1).between("0", "9") & bare.rlike(_MEASURE), F.lit("<measure>"))
            # A number may end the line above, so "In" after one begins a sentence.
            .when(after_number & F.lower(bare).isin(UNITS) & ~(starts_upper & F.lower(bare).isin(COMMON)), F.lit("<unit>"))
            # The same word has the same type wherever it stands, whatever comes before it.
            .when(starts_upper & ~F.lower(bare).isin(COMMON), F.lit("<name>"))
            .otherwise(F.lower(bare))
        )

    return F.transform(words, token)


def _codes(tokens: Column) -> Column:
    """A hash of each token, so that runs of tokens are hashed from whole numbers."""
    return F.transform(tokens, lambda token: F.xxhash64(token))


def _run(codes: Column, first: Column, length: int) -> Column:
    # Places beyond the end are NULL, which adds nothing to a hash.
    return F.xxhash64(*(F.get(codes, first + k) for k in range(length)))


def _windows(codes: Column) -> Column:
    """Hashes of all runs of `WINDOW` tokens; shorter texts are one run."""
    last = F.greatest(F.size(codes) - WINDOW, F.lit(0))
    runs = F.transform(F.sequence(F.lit(0), last), lambda i: _run(codes, i, WINDOW))
    return F.when(F.size(codes) > 0, runs).otherwise(F.array().cast("array<bigint>"))


def _short_runs(codes: Column, length: int) -> Column:
    """Hashes of all runs of fewer than `WINDOW` tokens in a text that is longer than they are."""
    runs = F.transform(F.sequence(F.lit(0), F.size(codes) - length), lambda i: _run(codes, i, length))
    return F.when(F.size(codes) > length, runs).otherwise(F.array().cast("array<bigint>"))


def _prepared(rows: DataFrame, key: str, name: str) -> DataFrame:
    return (
        rows.select(F.col(key).alias(name), _words(F.col("text")).alias("words"))
        .withColumn("template", _template(F.col("words")))
        .withColumn("plain", F.transform("words", F.lower))
        .withColumn("template_codes", _codes(F.col("template")))
        .withColumn("plain_codes", _codes(F.col("plain")))
    )


def _runs(prepared: DataFrame, name: str, short: list[int] = ()) -> DataFrame:
    """Rows for each run with its place and the values behind its placeholders.

    A run with placeholders has a second row, found by its plain words (`hash`) but counted as the
    same run (`window`). Runs of the lengths in `short` are added by their plain words.
    """
    values = lambda i: F.filter(
        F.transform(
            F.sequence(F.lit(1), F.lit(WINDOW)),
            lambda k: F.when(F.get("template", i + k - 1).startswith("<"), F.get("plain", i + k - 1)),
        ),
        lambda v: v.isNotNull(),
    )
    row = lambda hash, window, i, plain: F.struct(
        hash.alias("hash"), window.alias("window"), i.alias("place"), values(i).alias("slots"), F.lit(plain).alias("plain")
    )
    template, plain = _windows(F.col("template_codes")), _windows(F.col("plain_codes"))
    hashed = prepared.withColumn("template_runs", template).withColumn("plain_runs", plain)
    by_template = F.transform("template_runs", lambda h, i: row(h, h, i, False))
    by_words = F.filter(
        F.transform("plain_runs", lambda h, i: row(h, F.get("template_runs", i), i, True)), lambda r: r["hash"] != r["window"]
    )
    no_slots = F.array().cast("array<string>")
    by_length = [
        F.transform(
            _short_runs(F.col("plain_codes"), length),
            lambda h, i: F.struct(h.alias("hash"), h.alias("window"), i.alias("place"), no_slots.alias("slots"), F.lit(True).alias("plain")),
        )
        for length in short
    ]
    return hashed.select(name, F.inline(F.concat(by_template, by_words, *by_length))).toDF(
        name, "hash", f"{name}_window", f"{name}_place", f"{name}_slots", f"{name}_plain"
    )


def _hashes(prepared: DataFrame, short: list[int]) -> DataFrame:
    """(doc, hash) of the runs that `_runs` gives, without their places and values.

    Each place becomes a row before its runs are hashed, so that Spark compiles the hashing and no
    list of hashes is built for a text. A plain `explode` first filters by size, for which Spark would
    make the templates a second time; `explode_outer` does not.
    """
    size = F.size("plain_codes")
    every = F.when(size > 0, F.sequence(F.lit(0), size - 1))
    places = prepared.select("doc", "template_codes", "plain_codes", F.explode_outer(every).alias("at"))
    at, is_run = F.col("at"), F.col("at") <= F.greatest(size - WINDOW, F.lit(0))
    runs = places.select(
        "doc",
        F.when(is_run, _run(F.col("template_codes"), at, WINDOW)).alias("by_template"),
        F.when(is_run, _run(F.col("plain_codes"), at, WINDOW)).alias("by_words"),
        *(
            F.when((size > length) & (at <= size - length), _run(F.col("plain_codes"), at, length)).alias(f"of_{length}")
            for length in short
        ),
    )
    # Most runs hold no placeholder and are the same either way.
    others = F.when(F.col("by_words") != F.col("by_template"), F.col("by_words"))
    hashes = F.array("by_template", others, *(f"of_{length}" for length in short))
    return runs.select("doc", F.explode_outer(hashes).alias("hash")).where("hash IS NOT NULL")


def _whole(documents: DataFrame, items: DataFrame, key: str) -> DataFrame:
    """Documents of which a line or the whole text has just the words of an item."""

    def written(text: Column) -> Column:
        return F.array_join(F.transform(_words(text), F.lower), " ")

    lines = F.array_distinct(F.concat(F.array("text"), F.split("text", "\n")))
    held = documents.where(F.col(key).isNotNull()).select(F.col(key).alias("doc"), F.explode(F.transform(lines, written)).alias("written"))
    wanted = items.select(F.array_join("plain", " ").alias("written"), "item")
    return held.where("written != ''").join(wanted, "written").select("doc", "item").distinct()


def find(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds at least `MIN_PERCENT` percent.

    Returns doc_id, item_id, the share of the item's runs found (`coverage`), and whether values were
    changed (`changed`). Items of fewer than `WINDOW` words are found word for word inside longer
    texts, and with changed values only as a whole text. Items of fewer than `MIN_WORDS` words, or of
    little but numbers and names, are found word for word as a line or a whole text. Texts without words match nothing. Repeated
    documents are reported once per id, repeated items likewise; empty tables give an empty result;
    further columns are ignored.
    """
    prepared = cut_lineage(_prepared(benchmark.where("item_id IS NOT NULL").dropDuplicates(["item_id", "text"]), "item_id", "item"))
    literals = F.size(F.filter("template", lambda token: ~token.startswith("<")))
    telling = (literals >= MIN_LITERALS) & (F.size("words") >= MIN_WORDS)
    vague = prepared.where(~telling & (F.size("words") > 0))
    items = cut_lineage(_runs(prepared.where(telling), "item"))
    known = items.select("hash", "item_window", "item").distinct()
    known = F.broadcast(known) if items.count() <= MAX_COPIED_WINDOWS else known
    sizes = items.groupBy("item").agg(F.count_distinct("item_window").alias("windows"))

    # The lengths of items that are shorter than a run: four numbers at most.
    lengths = prepared.where(telling).select(F.size("words").alias("n")).where(F.col("n") < WINDOW)
    short = sorted(row.n for row in lengths.distinct().collect())

    hits = _hashes(_prepared(documents.where(F.col(key).isNotNull()), key, "doc"), short).join(known, "hash")
    likely = (
        hits.groupBy("doc", "item").agg(F.count_distinct("item_window").alias("found"))
        .join(sizes, "item")
        .where(F.col("found") * 100 >= F.col("windows") * MIN_PERCENT)
    )
    likely = cut_lineage(likely.select("doc", "item", "windows"))

    # Only documents that hold enough of an item are looked at again, now with their values.
    chosen = documents.join(likely.select(F.col("doc").alias(key)).distinct(), key, "left_semi")
    matched = (
        _runs(_prepared(chosen, key, "doc"), "doc", short)
        .join(items, "hash")
        .join(likely, ["doc", "item"])
        .withColumn("shift", F.col("doc_place") - F.col("item_place"))
        # Equal words have equal values.
        .withColumn("now", F.when(F.col("item_plain") | F.col("doc_plain"), F.col("item_slots")).otherwise(F.col("doc_slots")))
    )
    matched = cut_lineage(matched.select("doc", "item", "shift", "item_window", "windows", "item_slots", "now"))
    # Along one shift, each value of the item must stand for a single value of the document.
    slots = (
        matched.select("doc", "item", "shift", F.explode(F.arrays_zip(F.col("item_slots").alias("was"), F.col("now"))).alias("slot"))
        .groupBy("doc", "item", "shift", "slot.was")
        .agg(F.count_distinct("slot.now").alias("values"), F.max(F.col("slot.was") != F.col("slot.now")).alias("changed"))
        .groupBy("doc", "item", "shift")
        .agg(F.max("values").alias("values"), F.max("changed").alias("changed"))
    )
    consistent = join_grouped(matched.select("doc", "item", "shift", "item_window", "windows"), slots, ["doc", "item", "shift"], "left")
    inside = (
        consistent.where("values IS NULL OR values = 1")
        .groupBy("doc", "item")
        .agg(
            (F.count_distinct("item_window") / F.first("windows")).alias("coverage"),
            F.min(F.coalesce("changed", F.lit(False))).alias("changed"),
        )
        .where(F.col("coverage") * 100 >= MIN_PERCENT)
    )
    if not vague.isEmpty():
        inside = inside.union(_whole(documents, vague, key).select("doc", "item", F.lit(1.0), F.lit(False)))
    return inside.select(F.col("doc").alias("doc_id"), F.col("item").alias("item_id"), "coverage", "changed")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of the corpus that holds a benchmark item, with the item."""
    return find(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
