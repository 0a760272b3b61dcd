"""Line-first cleaning: judge every line, drop the failures, then judge what is left.

Only DataFrame functions are used, so the work stays in the JVM and a text is read once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.session import configure

WORD_GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8  # words in a window when looking for repetition
MENU_LINES = 5  # so many short lines in a row are a menu; fewer can be a title, an author and a date
SENTENCE_END = r"""[.!?\u2026:;,\u3002\uff01\uff1f\uff0c\uff1a\uff1b]["'\u201d\u2019\u00bb)\]]*\s*$"""

#: What pages say to their visitors, in English, German and French.
PROMPTS = "(?i)" + "|".join([
    r"\b(?:we|sites?|websites?|partners) (?:also |may )?uses? (?:[a-z]+ ){0,2}cookies\b",
    r"\b(?:accept|reject|decline|allow|manage) (?:all |our )?cookies\b", r"\b(?:our|the) use of cookies\b",
    r"\bby (?:using|continuing|clicking|browsing|visiting|accessing|signing up)\b.{0,80}?\byou (?:agree|accept|consent)\b",
    r"\bour (?:terms (?:of|and|&)|privacy (?:policy|notice)|cookie policy|(?:[a-z]+ )?newsletter|mailing list)\b",
    r"(?:^|[^a-z\s]\s*)all rights reserved *(?:[^a-z ]|$)", r"(?:\u00a9|\(c\)|\bcopyright) *(?:\u00a9|\(c\))? *[12][0-9]{3}\b",
    r"\bshare (?:this (?:article|page|post|story)|(?:this |it )?(?:on|via) (?:facebook|twitter|x|linkedin|whatsapp|e-?mail))\b",
    r"\b(?:follow|like|find) us on\b", r"^\W*(?:subscribe|sign up) (?:now|today|here|to|for)\b",
    r"\bwir (?:verwenden|nutzen|setzen) (?:[a-z]+ )?cookies\b", r"\balle rechte vorbehalten\b", r"\bnewsletter (?:abonnieren|bestellen)\b",
    r"\butilis(?:e|ons) des cookies\b", r"\btous droits r\u00e9serv\u00e9s\b", r"\b(?:abonnez|inscrivez)-vous\b",
])
#: What their links are called.  Prose can speak of these things too.
LINKS = "(?i)" + "|".join([
    r"\bterms (?:of|and|&) (?:use|service|conditions)\b", r"\b(?:privacy|cookie) (?:policy|notice|statement|settings|preferences)\b",
    r"\ball rights reserved\b", r"\bnewsletter\b", r"\bsubscribe\b", r"\bshare (?:this|on|via)\b", r"\bfollow us\b",
    r"\b(?:datenschutzerkl\u00e4rung|impressum|nutzungsbedingungen)\b",
    r"\b(?:mentions l\u00e9gales|politique de confidentialit\u00e9|conditions d.utilisation)\b",
])
#: Every match of the two holds one of these, which are faster to look for.
HINTS = [
    "cookie", "privacy ", "terms ", "newsletter", "mailing list", "rights reserved", "\u00a9", "(c)", "copyright", "you agree",
    "you accept", "you consent", "share ", "follow us", " us on", "subscribe", "sign up", "vorbehalten", "droits r", "-vous",
    "datenschutz", "impressum", "nutzungsbedingungen", "mentions l", "politique de conf", "conditions d",
]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def split_words(text: Column) -> Column:
    """The words of a text: runs of anything but ASCII white space."""
    return F.array_remove(F.split(text, WORD_GAP), "")


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of eight words that the text holds at least twice."""

    def covered(hashes: Column) -> Column:
        keyed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = _let(keyed, lambda k: F.array_sort(F.transform(
            F.filter(k, lambda e, j: (e["h"] == F.get(k, j - 1)["h"]) | (e["h"] == F.get(k, j + 1)["h"])),
            lambda e: e["i"],
        )))
        return _let(starts, lambda s: F.aggregate(
            F.transform(s, lambda at, j: F.least(F.coalesce(F.get(s, j + 1) - at, F.lit(WINDOW)), F.lit(WINDOW))),
            F.lit(0), lambda total, n: total + n,
        ))

    hashes = F.transform(
        F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(words, i, WINDOW))
    )
    some = _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(words) > WINDOW, some).otherwise(0).cast("long")


def has_word(text: Column) -> Column:
    """Whether there is anything but ASCII white space."""
    return F.rlike(text, F.lit(r"[^\x20\x09-\x0D]"))


def keeps_line(line: Column) -> Column:
    """Whether a line reads as prose.  Lines without words pass; a line fails as

    * navigation: a menu or table row, a separator for every fifth word or more;
    * punctuation: shouted or garbled, a doubled mark for every fifth word or more;
    * boilerplate: a notice or prompt to visitors (cookies, rights, terms, sharing,
      subscribing) for every 25 words or more, or the name of such a link for every fifth;
    * decoration: symbols on every fifth word or more, or one word four times in a row.
    """
    hinted = _let(F.lower(line), lambda low: reduce(or_, (F.contains(low, F.lit(hint)) for hint in HINTS)))
    return _let(F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D]+")) / 5, lambda fifth: (
        (F.regexp_count(line, F.lit(r"[|\u00bb\u2022]|->")) < F.greatest(fifth, F.lit(2)))
        & (F.regexp_count(line, F.lit(r"[!?]{2,}")) < F.greatest(fifth, F.lit(1)))
        & (F.regexp_count(line, F.lit(r"[#*$%&<>~^=]{2,}")) < F.greatest(fifth, F.lit(1)))
        & ~F.rlike(line, F.lit(r"(?:^| )([^ ]+)(?: \1){3}(?: |$)"))
        & (~hinted | (
            (F.regexp_count(line, F.lit(PROMPTS)) < F.greatest(fifth / 5, F.lit(1)))
            & (F.regexp_count(line, F.lit(LINKS)) < F.greatest(fifth, F.lit(1)))
        ))
    ))


def without_failed_lines(lines: Column) -> Column:
    """The lines that read as prose and are not part of a menu with one entry a line.

    A menu is a run of ``MENU_LINES`` lines or more, each of at most four words and 40
    characters and without punctuation at its end.  Lines without words don't end a run.
    """
    entry = lambda line: (
        (F.char_length(line) <= 40)
        & F.rlike(line, F.lit(r"^\s*+(?:\S++\s*+){1,4}$")) & F.rlike(line, F.lit(r"\p{L}")) & ~F.rlike(line, F.lit(SENTENCE_END))
    )
    kinds = F.array_join(F.transform(lines, lambda line: F.when(entry(line), "e").when(has_word(line), "t").otherwise("-")), "")
    run = rf"e(?:-*e){{{MENU_LINES - 1}}}"
    # Each match is the first entry of a run, or follows on the match before it.
    marked = lambda k: F.split(F.regexp_replace(k, rf"(?:\G(?!^)(-*)|(?={run}))e", "$1m"), "")
    in_menu = _let(kinds, lambda k: F.when(F.rlike(k, F.lit(run)), marked(k)))
    return _let(in_menu, lambda menu: F.filter(
        lines, lambda line, i: F.coalesce(F.get(menu, i) != "m", F.lit(True)) & keeps_line(line)
    ))


def assess(text: Column, min_kept: float = 0.7) -> Column:
    """A struct of counts, the cleaned text and the verdict for a text (null: empty).

    Fields: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``clean_text`` and ``kept``.  A text passes if
    it has at least 20 words, at most 30 % of them in repeated windows, and keeps at
    least ``min_kept`` of its characters once failed lines are gone.  Empty texts have
    zero counts and are not kept.
    """
    text = F.coalesce(text, F.lit(""))

    def over_lines(lines: Column, words: Column, whole: Column) -> Column:
        worded = _let(F.filter(lines, has_word), lambda x: F.size(x) - F.size(F.array_distinct(x)))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(whole, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            worded.cast("long").alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
            F.array_join(without_failed_lines(lines), "\n").alias("clean_text"),
            F.char_length(whole).alias("n_chars"),
        )

    found = _let(text, lambda whole: _let(split_words(whole), lambda words: _let(
        F.split(whole, "\n"), lambda lines: over_lines(lines, words, whole)
    )))
    failed = lambda x: (x["n_words"] < 20) | (100 * x["n_repeat_words"] > 30 * x["n_words"])
    return _let(found, lambda x: F.struct(
        *(x[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        failed(x).alias("base_failed"),
        x["clean_text"].alias("clean_text"),
        (~failed(x) & (F.char_length(x["clean_text"]) >= min_kept * x["n_chars"])).alias("kept"),
    ))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule counts and the verdict for every document of ``documents``."""
    docs = configure(spark).read.parquet(f"{source_dir}/documents.parquet")
    judged = docs.select("doc_id", assess(F.col("text")).alias("q"))
    return judged.select(
        "doc_id", "q.n_words", "q.word_chars", "q.n_symbols", "q.n_dup_lines", "q.n_repeat_words",
        "q.base_failed", "q.kept",
    )


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without rejected documents, each text without its failed lines.

    Other columns stay as they are, but ``n_chars``, where present, follows the text.
    """
    names = docs.columns
    judged = F.struct(F.struct(*(docs[c] for c in names)).alias("row"), assess(docs["text"]).alias("q"))
    # as the entry of a filtered list, a document is judged once for both its verdict and its text
    kept = docs.select(F.inline(F.filter(F.array(judged), lambda x: x["q"]["kept"])))
    changed = {"text": F.col("q.clean_text"), "n_chars": F.char_length("q.clean_text").cast("long")}
    return kept.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in names))
