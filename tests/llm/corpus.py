"""Small test corpora and related helpers. All text is synthetic."""

import random
import tracemalloc
from contextlib import contextmanager

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from riskloom.sources import workspace
from tests.support import make_df

_SYLLABLES = "ka to mi ra su ne lo pi da vé gu hö ban ter".split()

# An Arrow memory pool must outlive every buffer allocated from it.
_WORD_POOLS = []

# Names of the operators' intermediate and output columns.
INTERNAL_COLUMN_NAMES = (
    "row hash count words width first fingerprint leader component_id host path own label keep "
    "evidence start end kind value spans confidence item shingle part shard offset payload "
    "contents capture version lines deleted score rank query_id sequence_id ids _lookup_row "
    "set_id size sketch bucket band tile component kept length terms counts number file position"
).split()


def generate_prose(seed, num_words):
    """Generate deterministic sentences of random synthetic words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    sentences = (
        " ".join(words[start : start + 9]).capitalize()
        for start in range(0, num_words, 9)
    )
    return ". ".join(sentences) + "."


def edge_case_documents():
    """Return null, blank, duplicate, unusual-character and very long texts with distinct ids."""
    texts = [
        None,
        "",
        " \t\r\n",
        "one",
        "two words",
        "a  b   c\n\n d \n",
        "naïve Ünï 😀 字字 \u00a0\u2003 x\x00y \ufeff",
        "it's <|endoftext|> they'll",
        generate_prose(1, 30_000),
        "z" * 20_000,
        generate_prose(2, 60),
        generate_prose(2, 60),
    ]
    return list(enumerate(texts, start=-3))


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text) rows."""
    return make_df(spark, "doc_id long, text string", *rows)


def with_colliding_columns(df):
    """Add dummy columns whose names collide with the operators' internal columns."""
    return df.withColumns(
        {name: lit("x") for name in INTERNAL_COLUMN_NAMES if name not in df.columns}
    )


@contextmanager
def recorded_plans():
    """Collect the physical plan of every scratch table written inside the context."""
    plans = []
    original_write = workspace.write_scratch

    def recording_write(df, *options):
        plans.append(get_physical_plan(df))
        return original_write(df, *options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(workspace, "write_scratch", recording_write)
        yield plans


def measure_peak_memory(func):
    """Call a function and return its result and peak memory across Python, NumPy and Arrow."""
    default_pool = pa.default_memory_pool()
    _WORD_POOLS.append(pa.proxy_memory_pool(default_pool))
    pa.set_memory_pool(_WORD_POOLS[-1])
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1] + _WORD_POOLS[-1].max_memory()
    finally:
        tracemalloc.stop()
        pa.set_memory_pool(default_pool)


def shuffle_write_bytes(tasks):
    """Return the total shuffle bytes written by the tasks in an event log."""
    return sum(task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks)


def get_physical_plan(df):
    """Return a DataFrame's physical plan as a string, without executing it."""
    return df._jdf.queryExecution().executedPlan().toString()
