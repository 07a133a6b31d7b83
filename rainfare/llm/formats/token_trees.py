"""Update token counts incrementally after edits, without re-encoding whole documents.

A byte-level BPE tokenizer first splits text into pre-tokens and never merges across them. A transition from
non-whitespace to whitespace is always a pre-token boundary, regardless of context. Each document is split at such
boundaries into leaves of a few dozen pre-tokens, and a segment tree sums their character and token counts. An edit is
located using the character sums; only the affected leaves are re-encoded, and their ancestors' sums are updated.
"""

import base64
import os
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, reduce
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, struct

from rainfare.functions.expressions import aliased_columns, quoted
from rainfare.llm.core.groups import salted_join
from rainfare.llm.core.words import set_default_arrow_batch_bytes
from rainfare.operators.ranking import with_row_number
from rainfare.sources.folders import checkpointed

LEAF_CHARS = 256
# Maximum number of edit log entries per document that a task holds in memory at once.
EDIT_BATCH_SIZE = 100_000

# Pre-tokenization regex used by the GPT-2 family of tokenizers.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Characters with the Unicode White_Space property. Python's \s also matches four control characters.
_WHITESPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD = f"[{_WHITESPACE}]*+[^{_WHITESPACE}]*+"
_WORD_CACHE_SIZE = 2**18

_TREE_SCHEMA = (
    "struct<n_tokens: long, chars: array<int>, tokens: array<int>, encoded_chars: long>"
)
_TREE_ARROW_TYPE = pa.struct(
    {
        "n_tokens": pa.int64(),
        "chars": pa.list_(pa.int32()),
        "tokens": pa.list_(pa.int32()),
        "encoded_chars": pa.int64(),
    }
)

TokenCounter = Callable[[str], int]


@dataclass(frozen=True)
class Vocabulary:
    """The merge ranks of a byte-level BPE tokenizer. Special token strings are encoded as ordinary text."""

    ranks: dict[bytes, int]

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a ``.tiktoken`` file, by default ``$TOKENIZER_DIR/byte_bpe_50k.tiktoken``."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        )
        lines = map(bytes.split, file.read_bytes().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks",
            pat_str=PRE_TOKEN_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    def counter(self) -> TokenCounter:
        """Return a function that counts the tokens in a text, with an LRU cache of per-word counts."""
        encode = self.encoding().encode_ordinary
        split_words = re.compile(_WORD).findall
        count_word_tokens = lru_cache(_WORD_CACHE_SIZE)(lambda word: len(encode(word)))
        return lambda text: sum(map(count_word_tokens, split_words(text)))


def _split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    return re.findall(f"(?s)(?=.).{{0,{leaf_chars - 1}}}{_WORD}", text)


def _build_sum_tree(leaves: list[int]) -> list[int]:
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    sums = [0] * width + leaves + [0] * (width - len(leaves))
    for node in range(width - 1, 0, -1):
        sums[node] = sums[2 * node] + sums[2 * node + 1]
    return sums


@dataclass
class TokenTree:
    """A segment tree of character and token counts. Node 1 is the root; node ``i`` has children ``2i`` and ``2i + 1``.

    Leaves may be empty. ``encoded_chars`` is the number of characters passed to the tokenizer.
    """

    chars: list[int]
    tokens: list[int]
    encoded_chars: int = 0

    @classmethod
    def build(
        cls, text: str, count_tokens: TokenCounter, leaf_chars: int = LEAF_CHARS
    ) -> "TokenTree":
        leaves = _split_into_leaves(text, leaf_chars)
        return cls(
            _build_sum_tree(list(map(len, leaves))),
            _build_sum_tree(list(map(count_tokens, leaves))),
            len(text),
        )

    def as_row(self) -> dict:
        return {"n_tokens": self.tokens[1], **vars(self)}

    def edit(
        self,
        text: str,
        start: int,
        end: int,
        inserted: str,
        count_tokens: TokenCounter,
        leaf_chars: int = LEAF_CHARS,
    ) -> str:
        """Replace ``text[start:end]``, update the tree and return the new text.

        The re-encoded region includes the character on each side of the edit, so its boundaries fall in unchanged text.
        """
        first_leaf, first_offset = self._locate(max(start - 1, 0))
        last_leaf, last_offset = self._locate(max(min(end, len(text) - 1), 0))
        region = (
            text[first_offset:start]
            + inserted
            + text[end : last_offset + self.chars[last_leaf]]
        )
        n_slots = last_leaf - first_leaf + 1
        exceeds_capacity = len(region) > 2 * n_slots * leaf_chars
        leaves = _split_into_leaves(
            region, leaf_chars if exceeds_capacity else len(region) // n_slots + 1
        )
        leaves += [""] * (n_slots - len(leaves))
        for sums, values in (
            (self.chars, list(map(len, leaves))),
            (self.tokens, list(map(count_tokens, leaves))),
        ):
            if len(leaves) > n_slots:
                sums[:] = _build_sum_tree(
                    [
                        *filter(
                            None,
                            sums[len(sums) // 2 : first_leaf]
                            + values
                            + sums[last_leaf + 1 :],
                        )
                    ]
                )
                continue
            for node, value in enumerate(values, first_leaf):
                delta = value - sums[node]
                while node:
                    sums[node] += delta
                    node //= 2
        self.encoded_chars += len(region)
        return text[:start] + inserted + text[end:]

    def _locate(self, position: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf containing ``position``."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position - start >= self.chars[node]:
                start, node = start + self.chars[node], node + 1
        return node, start


def with_token_trees(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    tree_column: str = "token_tree",
    leaf_chars: int = LEAF_CHARS,
) -> DataFrame:
    """Add a token tree column whose ``n_tokens`` field is the exact token count. It can be persisted with the text.

    Null and empty texts have zero tokens, and long texts are never truncated. All rows (including duplicates) and
    columns are preserved; an existing ``tree_column`` is replaced.
    """

    def build_trees(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_tokens = vocabulary.counter()
        for texts in batches:
            trees = (
                TokenTree.build(text.as_py() or "", count_tokens, leaf_chars)
                for text in texts
            )
            yield pa.array([tree.as_row() for tree in trees], _TREE_ARROW_TYPE)

    set_default_arrow_batch_bytes()
    return docs_df.withColumn(
        tree_column,
        arrow_udf(build_trees, _TREE_SCHEMA)(make_valid_utf8(quoted(text_column))),
    )


def _apply_row_edits(
    text: str | None,
    stored_tree: dict | None,
    edits: Sequence[dict | None],
    count_tokens: TokenCounter,
    leaf_chars: int,
) -> dict:
    current_text = text or ""
    if stored_tree and stored_tree["chars"][1] == len(current_text):
        tree = TokenTree(stored_tree["chars"], stored_tree["tokens"])
    else:
        tree = TokenTree.build(current_text, count_tokens, leaf_chars)
    for edit in edits:
        if edit and edit["start"] is not None:
            start = min(max(edit["start"], 0), len(current_text))
            end = min(max(edit["end"] or 0, start), len(current_text))
            text = current_text = tree.edit(
                current_text,
                start,
                end,
                edit["inserted"] or "",
                count_tokens,
                leaf_chars,
            )
    return {"text": text, "tree": tree.as_row()}


def apply_edits(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    tree_column: str = "token_tree",
    edits_column: str = "edits",
    leaf_chars: int = LEAF_CHARS,
) -> DataFrame:
    """Apply each row's array of edits (structs of ``start``, ``end`` and ``inserted``) to its text and token tree.

    Offsets are in code points, refer to the text after all preceding edits, and are clamped to its bounds. An edit
    with a null ``start`` is a no-op, a null ``end`` only inserts, and a null ``inserted`` only deletes. Null text is
    edited as an empty string. The tree is rebuilt if it is null or does not match the text length. Its
    ``encoded_chars`` field reports how many characters were re-encoded. All rows and all other columns are preserved.
    """
    arrow_type = pa.struct({"text": pa.string(), "tree": _TREE_ARROW_TYPE})

    def edit_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_tokens = vocabulary.counter()
        for rows in batches:
            fields = (row.as_py().values() for row in rows)
            results = [
                _apply_row_edits(text, tree, edits or (), count_tokens, leaf_chars)
                for text, tree, edits in fields
            ]
            yield pa.array(results, arrow_type)

    set_default_arrow_batch_bytes()
    inputs = struct(
        make_valid_utf8(quoted(text_column)), quoted(tree_column), quoted(edits_column)
    )
    edited = arrow_udf(edit_batches, f"struct<text: string, tree: {_TREE_SCHEMA}>")(
        inputs
    )
    return docs_df.withColumns(
        {text_column: edited["text"], tree_column: edited["tree"]}
    )


def apply_edit_log(
    docs_df: DataFrame,
    log_df: DataFrame,
    vocabulary: Vocabulary,
    id_column: str = "doc_id",
    edits_at_once: int = EDIT_BATCH_SIZE,
    **options,
) -> DataFrame:
    """Run ``apply_edits`` on an edit log, ordered by id, ``step``, ``start``, ``end`` and ``inserted``.

    Documents with more than ``edits_at_once`` edits are processed in multiple batches, and their ``encoded_chars``
    covers only the last one. Finished documents skip later batches. Edits with a null or unmatched id are ignored, a
    null ``step`` sorts first, and duplicate edits are each applied. All rows and other ``docs_df`` columns are kept.
    """
    # Make the temporary column names longer than any input column name to avoid collisions.
    edits_column, has_more_column = (
        max(docs_df.columns, key=len) + suffix for suffix in ("_edits", "_more")
    )
    batches_df = _batch_edit_log(log_df, id_column, edits_at_once)
    n_batches = 1 + (batches_df.agg(F.max("turn")).first()[0] or 0)
    pending_df, finished_dfs = docs_df, []
    for batch_index in range(n_batches):
        batch_df = (
            batches_df.filter(col("turn") == batch_index)
            .select("id", "edits", "more")
            .toDF(id_column, edits_column, has_more_column)
        )
        edited_df = apply_edits(
            pending_df.join(batch_df, [id_column], "left"),
            vocabulary,
            edits_column=edits_column,
            **options,
        )
        edited_df = (
            checkpointed(edited_df.drop(edits_column))
            if batch_index + 1 < n_batches
            else edited_df
        )
        finished_dfs.append(
            edited_df.filter(f"{quoted(has_more_column)} IS NOT TRUE").selectExpr(
                *map(quoted, docs_df.columns)
            )
        )
        pending_df = edited_df.filter(quoted(has_more_column)).drop(has_more_column)
    return reduce(DataFrame.union, finished_dfs)


def _batch_edit_log(log_df: DataFrame, id_column: str, batch_size: int) -> DataFrame:
    """Collect up to ``batch_size`` ordered ``edits`` per ``id`` and batch (``turn``), flagging if ``more`` follow."""
    log_df = log_df.selectExpr(
        f"{quoted(id_column)} AS id", "step", "start", "end", "inserted"
    ).filter("id IS NOT NULL")
    numbered_df = with_row_number(log_df, list(map(col, log_df.columns)))
    bounds_df = numbered_df.groupBy("id").agg(
        *aliased_columns(low="min(ordinal)", high="max(ordinal)")
    )
    grouped = salted_join(numbered_df, bounds_df, "id", "ordinal").groupBy(
        "id", *aliased_columns(turn=f"(ordinal - low) div {batch_size}")
    )
    edits_sql = "sort_array(collect_list(struct(ordinal, start, end, inserted)))"
    return checkpointed(
        grouped.agg(*aliased_columns(edits=edits_sql, more="max(ordinal) < max(high)"))
    )
