"""Finding benchmark items in a corpus, also when their numbers, names and units were changed.

Texts become templates with typed placeholders, and the hashes of the templates' windows are joined. Windows that meet
an item at the same shift form one alignment, whose slots must be filled consistently. Only built-in functions are used.

Punctuation and spacing never matter, and case only in that a capital letter can mark a name. Texts are read whole.
A null text, or one without words, matches nothing; one shorter than a window matches only a text that is as short.
Null ids are ids like any other, a repeated item counts once, and columns other than the id and ``text`` are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_sort,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    lower,
    min_by,
    pmod,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftright,
    size,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from querytrail.llm.frames import (
    document_key,
    key_documents,
    stored,
    text_key,
    select_texts,
)

_WORD = r"[\p{L}\p{M}]++|\p{N}++(?:[.,]\p{N}++)*+"

# English numbers that are written as words.
_NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion"""

# Units of length, weight, volume, time, money and others, in the singular unless the plural is irregular.
_UNITS = """mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch inches ft foot
feet yard mile mg g kg milligram gram kilogram ton tonne oz ounce lb pound ml l milliliter liter millilitre litre cup
pint quart gallon sec second min minute h hr hour day week month year cent dollar euro yen rupee usd eur gbp percent
degree mph kph watt kw kwh volt joule calorie kb mb gb tb"""

# English words that are capitalized because they begin a sentence, not because they are names.
_SENTENCE_STARTERS = """The An This That These Those There It He She They We You His Her Their Each Every All Some How What When
Where Which Who Why If In On At For From To Of With After Before And But Then Is Are Was Were Do Does Did Find Calculate
Compute Solve Given Let Suppose"""

_BITSET_WORDS = 2**20


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window: int = 8, min_words: int = 13
) -> DataFrame:
    """One row per alignment of a document with an item of ``benchmark`` (``item_id``, ``text``).

    It has ``doc_id``, ``item_id``, the document's ``first_word`` (from 0), the number of ``matched_words`` and of
    ``verbatim_words``, the ``substitutions`` as "<type> old new", whether they are ``consistent``, and ``is_leak``.
    Consistent means that a value is replaced alike everywhere, and that different names stay different. An alignment is
    a leak if ``min_words`` words, or all of a shorter item, match either verbatim or under consistent substitutions.
    """
    return (
        _compute_alignments(docs, benchmark, window, min_words)
        .select("document.doc_id", "*")
        .drop("document")
    )


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, window: int = 8, min_words: int = 13
) -> DataFrame:
    """For each row, ``doc_id``, whether it is ``contaminated``, ``n_leaks``, and what is known of its longest leak.

    That is ``item_id``, ``first_word``, ``matched_words`` and ``n_substitutions``, all null for a clean document.
    Ties go to the smaller item id, then to the earlier place.
    """
    leak = struct(
        "item_id",
        "first_word",
        "matched_words",
        size("substitutions").alias("n_substitutions"),
    )
    longest = min_by(leak, struct(-col("matched_words"), leak)).alias("longest")
    leaks = _compute_alignments(docs, benchmark, window, min_words).filter("is_leak")
    found = leaks.groupBy("document").agg(count("*").alias("n_leaks"), longest)
    return (
        docs.select(document_key().alias("document"))
        .join(found, "document", "left")
        .select(
            "document.doc_id",
            isnotnull("n_leaks").alias("contaminated"),
            "n_leaks",
            "longest.*",
        )
        .fillna({"n_leaks": 0})
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 8, min_words: int = 13
) -> DataFrame:
    """The rows without a leak, with all their columns. Repeated rows stay repeated."""
    leaking = stored(
        _compute_alignments(docs, benchmark, window, min_words)
        .filter("is_leak")
        .select("document")
        .distinct()
    )
    return key_documents(docs).join(leaking, "document", "left_anti").select("row.*")


def _compute_alignments(
    docs: DataFrame, benchmark: DataFrame, window: int, min_words: int
) -> DataFrame:
    if window < 1:
        raise ValueError("window must be positive")
    wanted = stored(_build_benchmark_windows(benchmark, window))
    split = select_texts(docs).select(
        document_key().alias("document"), _extract_words().alias("words")
    )
    offered = _with_window_content(
        _prefilter_windows(_explode_windows(split, window), wanted), window
    )

    fillings = transform(
        "template",
        lambda word, at: concat_ws(" ", word, col("asked")[at], col("words")[at]),
    )
    covered = sequence("item_place", col("item_place") + size("template") - 1)
    shift = (col("place") - col("item_place")).alias("shift")
    aligned = (
        offered.join(wanted, ["hash", "template", "detail"])
        .groupBy("document", "item_id", "item_key", "item_words", shift)
        .agg(
            F.min("place").cast("long").alias("first_word"),
            size(_collect_distinct_elements(covered)).alias("matched_words"),
            size(
                _collect_distinct_elements(when(col("asked") == col("words"), covered))
            ).alias("verbatim_words"),
            array_sort(_collect_distinct_elements(F.filter(fillings, _is_slot))).alias(
                "slots"
            ),
        )
    )
    names = F.filter("slots", lambda slot: slot.startswith("<name>"))
    consistent = _all_distinct(transform("slots", _original_value)) & _all_distinct(
        transform(names, _substituted_value)
    )
    evidence = when(col("consistent"), col("matched_words")).otherwise(
        col("verbatim_words")
    )
    return (
        aligned.withColumn(
            "substitutions",
            F.filter(
                "slots", lambda slot: _original_value(slot) != _substituted_value(slot)
            ),
        )
        .withColumn("consistent", consistent)
        .withColumn("is_leak", evidence >= least("item_words", lit(min_words)))
        .drop("item_key", "item_words", "shift", "slots")
    )


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    items = benchmark.select(
        "item_id", text_key().alias("item_key"), _extract_words().alias("words")
    )
    windows = _with_window_content(
        _explode_windows(items.withColumn("item_words", size("words")), window), window
    )
    return windows.withColumnsRenamed(
        {"place": "item_place", "words": "asked"}
    ).distinct()


def _extract_words() -> Column:
    return regexp_extract_all(coalesce("text", lit("")), lit(_WORD), 0)


def _mask_quantities(words: Column) -> Column:
    """The words between spaces, with <number> and <unit> for those of these types."""
    text = concat(lit(" "), array_join(words, " "), lit(" "))
    text = regexp_replace(
        text,
        rf"(?i) (?:\p{{N}}[^ ]*+|{_build_alternation_regex(_NUMBER_WORDS)}(?= ))",
        " <number>",
    )
    return regexp_replace(
        text,
        rf"(?i) (<number>|many|much|per) {_build_alternation_regex(_UNITS)}s?(?= )",
        " $1 <unit>",
    )


def _build_templates(text: Column) -> Column:
    """Two readings in lower case. One has <name> for capitalized words; the other ensures that case hides nothing."""
    named = regexp_replace(
        text,
        rf" (?=\p{{Lu}}\p{{Ll}})(?!(?i){_build_alternation_regex(_SENTENCE_STARTERS)} )[^ ]++",
        " <name>",
    )
    return array(*[F.split(trim(lower(reading)), " ") for reading in (text, named)])


def _explode_windows(texts: DataFrame, window: int) -> DataFrame:
    """One row per window of each reading, with its ``place`` and ``hash``. The arrays are still the whole text's."""
    last = greatest(size("template") - window, lit(0))
    places = explode(when(size("words") > 0, sequence(lit(0), last)))
    in_window = [get("template", col("place") + step) for step in range(window)]
    typed = texts.withColumn("typed", _mask_quantities(col("words")))
    templated = typed.withColumn(
        "template", explode(_build_templates(col("typed")))
    ).drop("typed")
    return templated.withColumn("place", places).withColumn(
        "hash", xxhash64(*in_window)
    )


def _prefilter_windows(windows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Drop most windows that no item has before any shuffle, through a bit set of at most ``_SIEVE_WORDS`` rows."""
    cell = pmod(shiftright("hash", 6), lit(_BITSET_WORDS))
    bit = expr("shiftleft(1L, int(hash & 63))")
    sieve = wanted.groupBy(cell.alias("cell")).agg(bit_or(bit).alias("bits"))
    is_set = cell.eqNullSafe(sieve.cell) & (sieve.bits.bitwiseAND(bit) != 0)
    return windows.join(broadcast(sieve), is_set, "left_semi")


def _with_window_content(windows: DataFrame, window: int) -> DataFrame:
    """Cut the arrays down to the window, and add ``detail``.

    A template that is mostly slots would fit any table or list of names. Its detail is a hash of the actual words,
    so that it only matches verbatim.
    """
    template, words = (
        F.slice(name, col("place") + 1, window) for name in ("template", "words")
    )
    cut = windows.withColumns(
        {"template": template, "words": F.split(lower(array_join(words, " ")), " ")}
    )
    slots = regexp_count(array_join("template", " "), lit("<"))
    return cut.withColumn(
        "detail", when(slots * 2 > size("template"), xxhash64("words")).otherwise(0)
    )


def _build_alternation_regex(*word_lists: str) -> str:
    return f"(?:{'|'.join(word for words in word_lists for word in words.split())})"


def _is_slot(word: Column) -> Column:
    return word.startswith("<")


def _original_value(slot: Column) -> Column:
    return F.split(slot, " ")[1]


def _substituted_value(slot: Column) -> Column:
    return F.split(slot, " ")[2]


def _collect_distinct_elements(arrays: Column) -> Column:
    """The distinct elements of an alignment's arrays, of which it has at most two per word of the item."""
    return array_distinct(flatten(collect_set(arrays)))


def _all_distinct(values: Column) -> Column:
    return size(array_distinct(values)) == size(values)
