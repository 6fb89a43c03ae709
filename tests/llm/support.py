"""Synthetic corpora and pure-Python reference implementations of the corpus operators."""

import os
import random
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

# Names that the operators use for intermediate or output columns.
COLLIDING_COLUMNS = """
    size shard slot slice rank end_byte doc_order doc_hash carried_0 carried_1 cut spans n_words kept navigation
    node digest folder own found prediction matches contaminated time url source stored version length a.b
""".split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words, vocabulary=50_000):
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    sentence_ends = {*range(7, num_words, 8), num_words - 1}
    return " ".join(
        f"w{rng.randrange(vocabulary):x}{'.' * (index in sentence_ends)}"
        for index in range(num_words)
    )


def replace_random_words(text, seed, num_edits):
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def documents(spark, rows, partitions=2):
    """Create a DataFrame from (id, text) pairs, or from plain texts with sequential ids."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    ids = pa.array([i for i, _ in pairs], pa.int64())
    texts = pa.array([text for _, text in pairs], pa.string())
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).coalesce(
        partitions
    )


def with_colliding_columns(df):
    return df.select(
        "*", *(lit(f"own {name}").alias(name) for name in COLLIDING_COLUMNS)
    )


def assert_columns_preserved(result_df, overwritten_columns):
    """Assert that column names are unique and that, of the colliding columns, only ``overwritten_columns`` changed."""
    row = result_df.first()
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert {name for name in COLLIDING_COLUMNS if row[name] != f"own {name}"} == set(
        overwritten_columns
    )


def read_rows(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(table[name].to_pylist() for name in columns), strict=True))


def tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def _tokenizer(name):
    return Tokenizer.from_file(tokenizer_path(name))


def token_ids(text, name="word_bpe_49k.json"):
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


def reference_substring_dedup(pairs, window_size=20):
    """Return each document's remaining words after removing every previously seen n-gram."""
    seen_ngrams, words_by_doc = set(), {}
    for doc_id, text in sorted(pairs):
        words, removed_indices = split_words(text), set()
        for start in range(len(words) - window_size + 1):
            ngram = tuple(words[start : start + window_size])
            if ngram in seen_ngrams:
                removed_indices.update(range(start, start + window_size))
            seen_ngrams.add(ngram)
        words_by_doc[doc_id] = [
            word for index, word in enumerate(words) if index not in removed_indices
        ]
    return words_by_doc


def reference_jaccard_join(pairs, threshold_percent=80, shingle_size=5):
    """Return each document's class id and link count, using exact Jaccard similarity on all pairs sharing a shingle."""
    shingle_counts = {}
    docs_by_shingle = defaultdict(list)
    for doc_id, text in pairs:
        words = split_words(text)
        shingles = {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        shingle_counts[doc_id] = len(shingles)
        for shingle in shingles:
            docs_by_shingle[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in docs_by_shingle.values() for pair in combinations(ids, 2)
    )
    link_counts = Counter()
    components = {doc_id: {doc_id} for doc_id in shingle_counts}
    for (left, right), overlap in overlaps.items():
        if 100 * overlap >= threshold_percent * (
            shingle_counts[left] + shingle_counts[right] - overlap
        ):
            link_counts.update((left, right))
            if components[left] is not components[right]:
                components[left] |= components[right]
                components.update(dict.fromkeys(components[right], components[left]))
    return {
        doc_id: (min(component), link_counts[doc_id])
        for doc_id, component in components.items()
    }


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
