"""Find benchmark questions in documents, also with other numbers, names or units.

Texts are turned into templates: numbers, names and units give way to typed
placeholders, letter case and closing punctuation go.  Windows of template words are
hashed and joined to find where a question may stand.  There its words are aligned with
the document's, and the slots are compared: a question asked again with new values gives
each old value one new value throughout.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickgrid.llm.components import stored
from tickgrid.session import shared_dir

WHITE = r"[\x20\x09-\x0D]+"
# Units that follow a number.
UNITS = ("km", "m", "cm", "mm", "mi", "miles", "ft", "feet", "in", "inches", "kg", "g", "mg", "lb", "lbs", "pounds", "oz", "l", "ml", "liters",
         "litres", "gallons", "s", "sec", "seconds", "min", "minutes", "h", "hours", "days", "weeks", "months", "years", "dollars", "euros",
         "cents", "percent", "degrees", "mph", "kmh")
# Benchmark windows up to this number (16 bytes each) are sent to every task; more are joined by shuffling.
BROADCAST_WINDOWS = 1_000_000


def template(text: Column) -> Column:
    """A text's template: as many words as the text, in lower case, with <name>, <num> and <unit> in place of values."""
    text = F.regexp_replace(text, r"(?<=[\p{L}\p{N},;] )\p{Lu}[\p{L}'-]*+", "<name>")
    text = F.regexp_replace(text, r"[$€£]?\d[\d.,]*+%?", "<num>")
    text = F.regexp_replace(F.lower(text), rf"<num>( ?)(?:{'|'.join(UNITS)})(?![\p{{L}}\p{{N}}])", "<num>$1<unit>")
    return F.regexp_replace(text, r"(?<=[\p{L}>])[.,;:!?\"')]++", "")


def words(text: Column) -> Column:
    """White-space separated words of a text; none for a blank or null text."""
    found = F.filter(F.split(text, WHITE), lambda w: w != "")
    return F.coalesce(found, F.array().cast("array<string>"))


def bare(word: Column) -> Column:
    """A word without closing punctuation."""
    return F.regexp_replace(word, r"[.,;:!?\"')]+$", "")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, also where ``use`` reads it for every element of an array."""
    return F.transform(F.array(value), use)[0]


def _windows(tokens: Column, raw: Column, size: int) -> Column:
    """(at, hash) of every window of ``size`` words; texts under ``size`` words are one window.

    Windows with more placeholders than other words would match any list of numbers or
    names, so that their hash is that of the text's own words.
    """

    literal = lambda found: F.array_remove(F.array_remove(F.array_remove(found, "<num>"), "<name>"), "<unit>")
    least = F.least(F.lit(size), F.size(tokens))

    def by_template(at: Column) -> Column:
        return F.xxhash64(F.slice(tokens, at + 1, size))

    def by_either(at: Column) -> Column:
        own = F.transform(F.slice(raw, at + 1, size), lambda w: bare(F.lower(w)))
        return F.when(2 * F.size(literal(F.slice(tokens, at + 1, size))) < least, F.xxhash64(own)).otherwise(by_template(at))

    places = F.sequence(F.lit(0), F.greatest(F.size(tokens) - size, F.lit(0)))
    hashed = lambda key: F.transform(places, lambda at: F.struct(at.alias("at"), key(at).alias("hash")))
    # Most texts hold too few placeholders for any such window, which spares the look at each.
    return F.when(2 * (F.size(tokens) - F.size(literal(tokens))) > least, hashed(by_either)).otherwise(hashed(by_template))


def _aligned(item: Column, tokens: Column, start: Column, reach: Column) -> Column:
    """For each word of ``item`` its place in ``tokens``, or null, where most words are equal in order.

    The item begins up to ``reach`` words from ``start``.  Each word left out of the item or
    put into it costs as much as an equal word gains, so that parts are joined only where
    that finds more words than lie between them.
    """
    cell = lambda score, path: F.struct(score.cast("int").alias("score"), path.alias("path"))

    def following(row: Column, i: Column) -> Column:
        def place(before: Column, k: Column) -> Column:
            at = i + start - reach + k
            equal = F.coalesce((F.get(item, i) == F.get(tokens, at)).cast("int"), F.lit(0))
            left_out = F.get(row, k + 1)
            return F.greatest(cell(before["score"] + equal, F.concat(before["path"], F.array(at))),
                              cell(left_out["score"] - 1, F.concat(left_out["path"], F.array(F.lit(None).cast("int")))))

        def put_in(done: Column, here: Column) -> Column:
            last = F.get(done, F.size(done) - 1)
            return F.concat(done, F.array(F.greatest(here, cell(last["score"] - 1, last["path"]))))

        return F.aggregate(F.transform(row, place), F.slice(row, 1, 0), put_in)

    first = F.transform(F.sequence(F.lit(0), 2 * reach), lambda k: cell(F.lit(0), F.array().cast("array<int>")))
    return F.array_max(F.aggregate(F.sequence(F.lit(0), F.size(item) - 1), first, following))["path"]


def _compared(path: Column, share: float) -> Column:
    """(found, matched, new_values) of an item whose words stand at ``path`` in the document."""

    def name_words(at: Column) -> Column:
        """The word, and its direct neighbours if they belong to the same name."""
        one_name = lambda a, b: (F.get("tokens", a) == "<name>") & (F.get("tokens", b) == "<name>") & (F.get("raw", a) == bare(F.get("raw", a)))
        return F.array_compact(F.array(bare(F.get("raw", at)), F.when(one_name(at, at + 1), bare(F.get("raw", at + 1))),
                                       F.when(one_name(at - 1, at), bare(F.get("raw", at - 1)))))

    def judged(same: Column) -> Column:
        slots = F.array_distinct(F.transform(F.filter(same, lambda p: p["item"].startswith("<")),
                                             lambda p: F.struct(bare(p["old"]).alias("old"), name_words(p["at"]).alias("new"))))
        return _let(slots, lambda slots: F.struct(
            ((F.size(same) >= share * F.size("item_tokens")) & F.forall(slots, lambda a: F.size(F.aggregate(
                F.filter(slots, lambda b: a["old"] == b["old"]), a["new"], lambda left, b: F.array_intersect(left, b["new"]))) > 0)).alias("found"),
            F.size(same).alias("matched"), F.exists(slots, lambda p: p["old"] != p["new"][0]).alias("new_values")))

    beside = lambda path: F.transform(F.col("item_tokens"), lambda t, i: F.struct(t.alias("item"), F.get("item_raw", i).alias("old"), F.get(path, i).alias("at")))
    # The first word of a text is no name there, but may look like one within a document.
    equal = lambda p: (p["item"] == F.get("tokens", p["at"])) | (~p["item"].startswith("<") & (bare(F.lower(p["old"])) == bare(F.lower(F.get("raw", p["at"])))))
    return _let(path, lambda path: _let(F.filter(beside(path), equal), judged))


def find_questions(docs: DataFrame, benchmark: DataFrame, size: int = 8, share: float = 0.6) -> DataFrame:
    """Benchmark items inside the whole texts of ``docs``: doc_id, item_id, matched, item_words, new_values.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  A pair is returned if
    at least ``share`` of the item's template words stand in the document in their order,
    ``size`` or more in a row among them, and its values are replaced consistently.  Words
    may be missing or put in between, but fewer than the words that follow or go before.
    Values may become names of up to three words.  ``new_values`` says whether values differ.
    Every run of ``size`` common words is found, and a shorter item as a whole; runs that are
    mostly values only with the same values.  Null and empty texts match nothing; other
    columns are ignored, and repeated rows give one pair.
    """
    shared_dir(docs.sparkSession)
    items = (benchmark.filter(F.length(F.trim("text")) > 0).select("item_id", F.col("text").alias("item_text")).dropDuplicates()
             .select("item_id", words(F.col("item_text")).alias("item_raw"), words(template(F.col("item_text"))).alias("item_tokens"),
                     "item_text")
             .filter(F.size("item_tokens") > 0).checkpoint())
    # Within a document the first word may look like a name.
    within = F.slice(words(template(F.concat(F.lit("a "), F.ltrim("item_text")))), 2, 1 << 30)
    forms = items.select("item_id", "item_raw", "item_tokens").union(items.select("item_id", "item_raw", within))
    lengths = sorted(r[0] for r in items.select(F.least(F.size("item_tokens"), F.lit(size))).distinct().collect())  # at most ``size`` lengths
    if not lengths:
        lengths = [size]

    keys = None
    for n in lengths:
        of = forms.filter(F.least(F.size("item_tokens"), F.lit(size)) == n)
        part = of.select("item_id", F.explode(_windows(F.col("item_tokens"), F.col("item_raw"), n)).alias("w"))
        keys = part if keys is None else keys.unionByName(part)
    keys = keys.select("item_id", F.col("w.at").alias("item_at"), F.col("w.hash").alias("hash")).distinct().checkpoint()
    if keys.count() <= BROADCAST_WINDOWS:
        keys = F.broadcast(keys)
    text_words = docs.select("doc_id", words(F.col("text")).alias("raw"), words(template(F.col("text"))).alias("tokens"))
    all_windows = F.concat(*(_windows(F.col("tokens"), F.col("raw"), n) for n in lengths))
    # Stored, few places have a known small size and are sent to the texts; the texts aren't shuffled to find them.
    places = stored(text_words.select("doc_id", F.explode(all_windows).alias("w")).select("doc_id", F.col("w.at").alias("at"), F.col("w.hash").alias("hash"))
                    .join(keys, "hash").select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct())

    # The part of the document around each place, with room for words put in.
    reach = F.floor(F.size("item_tokens") / 2).cast("int")
    first = F.greatest(F.col("shift") - reach, F.lit(0))
    around = lambda found: F.slice(found, first + 1, F.size("item_tokens") + 2 * reach)
    found = (docs.select(F.col("doc_id").alias("_id"), "text").join(places, F.col("_id").eqNullSafe(F.col("doc_id")))
             .join(items, "item_id")
             .select("doc_id", "item_id", "item_tokens", "item_raw", around(words(F.col("text"))).alias("raw"), around(words(template(F.col("text")))).alias("tokens"),
                     (F.col("shift") - first).alias("start"), reach.alias("reach"))
             .checkpoint())  # else the template is worked out again for every word compared below
    straight = _compared(F.transform("item_tokens", lambda t, i: i + F.col("start")), share)
    joined = _compared(_aligned(F.col("item_tokens"), F.col("tokens"), F.col("start"), F.col("reach")), share)
    # Aligning is the dearest step, and in vain where too few of the words are there at all.
    enough = F.size(F.filter("item_tokens", lambda t: F.array_contains("tokens", t))) >= share * F.size("item_tokens")
    best = _let(straight, lambda s: F.when((s["matched"] == F.size("item_tokens")) & s["found"] | ~enough, s).otherwise(F.greatest(s, joined)))
    return (found.select("doc_id", "item_id", F.size("item_tokens").alias("item_words"), best.alias("best")).checkpoint().filter("best.found")
            .groupBy("doc_id", "item_id", "item_words").agg(F.max("best.matched").alias("matched"), F.min("best.new_values").alias("new_values")))
