"""Group the spelling variants of words: each word with the more frequent one it is a slip of.

Two words are near if one inserted, deleted or replaced letter turns one into the other. A
permuterm index finds them: a word is ended by ``$`` and turned until the edited letter stands last.
What comes before that letter is then the same for both words, so rotations that are sorted by this
beginning lie together, and no word is compared with words outside its few groups. A rotation
is its word, so a group has at most one member for each letter of the alphabet and one more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.session import materialize, work_path

END = "$"
#: Beginnings of longer words are kept as digests, so that a rotation's key stays short.
LONG_WORD = 63
#: Rotations are many times their words, so few words make a task.
WORDS_A_TASK = 25_000
#: What a rotation says of its word: nothing is left out; a letter is; a letter is that differs from the one before it.
WHOLE, CUT, FIRST_CUT = 0, 1, 2


def letter_runs(docs: DataFrame, shortest: int = 7) -> DataFrame:
    """``doc_id`` and ``word`` for every maximal run of Latin letters (A to Z, a to z and U+00C0 to U+00FF)
    of at least ``shortest`` letters in ``text``. A to Z are lower-cased, other letters stay. Null and empty texts have none."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(rf"[A-Za-zÀ-ÿ]{{{shortest},}}"), F.lit(0))).alias("word"))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowered = F.when(F.length("word") == F.octet_length("word"), F.lower("word")).otherwise(F.translate("word", upper, upper.lower()))
    return runs.select("doc_id", lowered.alias("word"))


def count_words(runs: DataFrame, shortest: int = 7, fewest: int = 2) -> DataFrame:
    """``word`` and its occurrences ``n``, for words of at least ``shortest`` letters that occur ``fewest`` times or more."""
    return runs.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= fewest)


def _rotations(words: DataFrame) -> DataFrame:
    """``beginning``, ``kind``, ``word`` and ``n`` of all rotations of each word, entire and without their last letter."""
    length = F.length("word")
    turned = words.select("word", "n", F.explode(F.sequence(F.lit(0), length)).alias("at"))
    at = F.col("at")
    head, letter = F.left("word", at), F.col("word").substr(at + 1, F.lit(1))
    before = F.when(at > 0, F.col("word").substr(at, F.lit(1))).otherwise("")

    def entry(tail_from: Column, kind: Column) -> Column:
        beginning = F.concat(F.col("word").substr(tail_from, length), F.lit(END), head)
        return F.struct(F.when(length <= LONG_WORD, beginning).otherwise(F.sha2(beginning, 256)).alias("beginning"), kind.alias("kind"))

    whole = entry(at + 1, F.lit(WHOLE))
    cut = F.when(at < length, entry(at + 2, F.when(letter == before, CUT).otherwise(FIRST_CUT)))
    return (turned.select("word", "n", F.explode(F.array(whole, cut)).alias("rotation")).where("rotation IS NOT NULL")
            .select("rotation.beginning", "rotation.kind", "word", "n"))


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` (how many words are near) and ``best`` (the most frequent of them, of equally
    frequent ones the first in code-point order, as ``n`` and ``word``). Words without near ones are left out.

    Two words of one length share the beginning that lacks their different letters. A word and one that
    has a letter more share the shorter one's whole rotation; of equal letters in a row only the first counts, so each pair meets once.
    """
    groups = (_rotations(words).groupBy("beginning").agg(F.collect_list(F.struct("kind", "word", "n")).alias("members"))
              .where(F.size("members") > 1))

    def summary(one: Column) -> Column:
        def near(other: Column) -> Column:
            replaced = (one.kind != WHOLE) & (other.kind != WHOLE) & (one.word != other.word)
            return replaced | (one.kind + other.kind == FIRST_CUT) & (one.kind != other.kind)

        others = F.filter("members", near)
        best = F.array_min(F.transform(others, lambda o: F.struct((-o.n).alias("minus_n"), o.word.alias("word"))))
        return F.struct(one.word.alias("word"), F.size(others).alias("n_near"), best.alias("best"))

    found = groups.select(F.explode(F.transform("members", summary)).alias("s")).where("s.n_near > 0")
    return (found.groupBy("s.word").agg(F.sum("s.n_near").alias("n_near"), F.min("s.best").alias("best"))
            .select("word", "n_near", F.struct((-F.col("best.minus_n")).alias("n"), "best.word").alias("best")))


def group_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """Per row of ``words`` (distinct ``word`` and its count ``n``): ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``form`` is the most frequent near word if it occurs at least ``times`` as often, else null. ``root`` is the word at the end
    of the chain of forms, the word itself if it has none. Other columns of ``words`` are ignored; an
    empty table gives an empty one. The work for one word grows with the square of its length.
    """
    spark = words.sparkSession
    words = materialize(words.select("word", "n"), work_path(spark, "word_counts"))
    words = words.repartition(1 + words.count() // WORDS_A_TASK, "word")
    near = words.join(near_words(words), "word", "left")
    known = F.col("best.n") >= times * F.col("n")
    forms = materialize(near.select("word", F.when(known, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                    F.when(known, F.col("best.n")).alias("form_n")), work_path(spark, "word_forms"))
    step = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = step.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = materialize(step.join(further, "root", "left"), work_path(spark, "word_roots"))
        step = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next IS NOT NULL").isEmpty():
            break
    return forms.join(step, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
