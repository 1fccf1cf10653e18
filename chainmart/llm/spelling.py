"""Words that differ by one letter, found by walking all words through a trie of all words.

The trie is a pair of tables, built level by level: edges lead from a beginning (node) that
many words share to its longer beginnings; where few words are left below a node, they are
listed as its leaves. Every word starts at the node of its own first letters. Each step joins
the states (word, position, node, edits) that are still under way with the edges of their
nodes; an edge may match the word's next letter or, once, replace, insert or skip one. States
that reach a leaf are compared with its words. Each word is also entered backwards, and edits
are only tried in the second half of either form, so that few paths branch near the root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainmart.llm.frames import stored

LETTERS = "[A-Za-zÀ-ÿ]"
# A node with at most so many words below it lists them instead of branching further.
LEAF = 24
# After every word comes a mark, so that a word that begins another one is a leaf as well.
END = "\n"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(docs: DataFrame, text_col: str = "text", least: int = 1) -> DataFrame:
    """``docs`` with a row for each maximal run of at least ``least`` letters in the text, in
    a column ``word`` in place of the text; only A-Z are lower-cased. A null text has none."""
    runs = F.explode(F.regexp_extract_all(text_col, F.lit(f"{LETTERS}{{{least},}}"), F.lit(0)))
    others = [c for c in docs.columns if c.lower() not in (text_col.lower(), "word")]
    return docs.select(*others, runs.alias("word")).withColumn("word", F.translate("word", UPPER, LOWER))


def word_counts(words: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """(word, n): the words (column ``word``) of at least ``min_length`` characters that
    occur at least ``min_count`` times."""
    counts = words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= min_count)


def _tail(word: Column, start: Column) -> Column:
    """The characters of ``word`` from place ``start`` (from 0) on."""
    return F.substring(word, start + 1, F.char_length(word))


def _next_states() -> Column:
    """The states an edge leads to: the letter matches, or is the word's one edit there.

    An insertion or deletion within a run of equal letters gives the same word at each place,
    so it is only tried at the run's end.
    """
    own, after = F.substring("word", F.col("pos") + 1, F.lit(1)), F.substring("word", F.col("pos") + 2, F.lit(1))
    may_edit = (F.col("edits") == 0) & (F.col("pos") >= F.col("half"))

    def state(condition: Column, step: int, edits: Column) -> Column:
        return F.when(condition, F.struct((F.col("pos") + step).alias("pos"), edits.alias("edits")))

    return F.array_compact(
        F.array(
            state(F.col("letter") == own, 1, F.col("edits")),
            state(may_edit & (F.col("letter") != own), 1, F.lit(1)),
            state(may_edit & (F.col("letter") != own), 0, F.lit(1)),
            state(may_edit & (F.col("letter") == after) & (own != after), 2, F.lit(1)),
        )
    )


def near_words(words: DataFrame, leaf: int = LEAF) -> DataFrame:
    """(word, near): all pairs, in both orders, of different words (column ``word``, without
    line breaks) that one inserted, deleted or replaced character turns into each other.

    The trie takes as many rounds as the longest beginning that more than ``leaf`` words share
    has characters.
    """
    # An edit leaves the first or the last half as it is; the mark in front counts as well.
    half = (F.floor(F.char_length("word") / 2) + 1).cast("int").alias("half")
    forms = [F.concat(F.lit(mark), w, F.lit(END)) for mark, w in ((">", F.col("word")), ("<", F.reverse("word")))]
    both = stored(words.distinct().select(F.explode(F.array(*forms)).alias("word"), half), "trie-words")
    level = both.agg(F.min("half")).first()[0]
    found, branching = None, both
    states = both.select("word", "half", F.lit(level).alias("pos"), F.substring("word", 1, level or 0).alias("node"), F.lit(0).alias("edits"))
    while level is not None:
        node = F.substring("word", 1, level).alias("node")
        below = branching.select("word", node)
        sizes = stored(below.groupBy("node").agg(F.count("*").alias("below")), "trie-nodes")
        below = stored(below.join(sizes, "node"), "trie-leaves")
        leaves = below.where(F.col("below") <= leaf).select("node", F.col("word").alias("other"))
        rest = F.when(F.col("edits") == 1, _tail(F.col("other"), F.lit(level)) == _tail(F.col("word"), F.col("pos")))
        ends = (
            states.join(leaves, "node")
            .where(rest.otherwise(F.levenshtein("word", "other", 1) == 1))
            .select("word", "other")
        )
        found = ends if found is None else found.unionByName(ends)
        branching = below.where(F.col("below") > leaf).select("word")
        edges = stored(
            branching.select(node, F.substring("word", level + 1, 1).alias("letter")).distinct(), "trie-edges"
        )
        if edges.isEmpty():
            break
        states = stored(
            states.join(edges, "node")
            .select("word", "half", F.concat("node", "letter").alias("node"), F.inline(_next_states())),
            "trie-states",
        )
        level += 1
    if found is None:
        return words.select("word", F.col("word").alias("near")).limit(0)
    plain = [
        F.when(F.col(c).startswith(">"), F.expr(f"substring({c}, 2, char_length({c}) - 2)"))
        .otherwise(F.reverse(F.expr(f"substring({c}, 2, char_length({c}) - 2)")))
        for c in ("word", "other")
    ]
    return found.select(plain[0].alias("word"), plain[1].alias("near")).distinct()


def spelling_variants(counts: DataFrame, ratio: int = 5, leaf: int = LEAF) -> DataFrame:
    """One row per word of ``counts`` (word, n): the more frequent word it is a spelling of.

    ``form`` is the near word (see :func:`near_words`) of largest n, the first in code-point
    order among equals, if it occurs at least ``ratio`` times as often, else null; ``root`` is
    where following forms from word to word ends, the word itself if it has no form. ``n_near``
    counts near words, ``form_n`` is the form's n. Null words are left out; repeated words
    count as one, with the largest n.
    """
    counts = stored(counts.where("word IS NOT NULL").groupBy("word").agg(F.max("n").alias("n")), "word-counts")
    near = near_words(counts.select("word"), leaf).join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    is_form = -F.col("best.less") >= ratio * F.col("n")
    forms = stored(
        counts.join(best, "word", "left").select(
            "word",
            F.when(is_form, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, -F.col("best.less")).alias("form_n"),
        ),
        "word-forms",
    )
    # Each round doubles the way to the root; n grows by the ratio with every form.
    roots = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"), "word-roots")
        if roots.where("further IS NOT NULL").isEmpty():
            break
        roots = roots.drop("further")
    return forms.join(roots.drop("further"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
