"""Small synthetic corpora and reference implementations for testing the operators."""

import random
from collections.abc import Callable, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shoalbook.llm.encoding import TOKEN_ID_DTYPE, resolve_tokenizer_path
from tests.tables import make_df

COMMON_WORDS = "the of and to a in is that it for was on".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\r\n ",
    "one",
    "It's  12.5%,\tisn't it?\r\n\n  Yes! ",
    "Ünï cöde é 漢字 😀  　x ▁ ▁y",
    "a <|endoftext|> b<|startoftext|><s> </s> # \x00",
    "x" * 30_000,
]
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = """row start length offset count leaf line token text_key dropped rate weight size draw n
    identity verdict spans signatures text_hash band cell payload content_key is_root a.b""".split()


def generate_words(seed: int, count: int) -> list[str]:
    """Generate random words, about a third of which are common English words."""
    rng = random.Random(seed)
    lengths = (rng.randint(3, 8) for _ in range(count))
    random_words = ("".join(rng.choices("aeioulmnrst", k=length)) for length in lengths)
    return [
        rng.choice(COMMON_WORDS) if rng.random() < 1 / 3 else word
        for word in random_words
    ]


def generate_prose(seed: int, count: int = 120) -> str:
    """Generate random text with ten words per sentence and four sentences per line."""
    words = generate_words(seed, count)
    sentences = [
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, count, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 4]) for i in range(0, len(sentences), 4)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Randomly replace, insert or delete words in the text."""
    rng, words = random.Random(seed), text.split(" ")
    for new_word in generate_words(-seed - 1, num_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice(
            [[new_word], [new_word, words[i]], [] if len(words) > 1 else [new_word]]
        )
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows with edge-case texts, a very long text, a duplicate row, and duplicate and null IDs."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 20_000),
        *(generate_prose(seed, 30 * seed) for seed in range(2, 12)),
    ]
    rows = [(3 * i - 5, text) for i, text in enumerate(texts)]
    return [
        *rows,
        rows[-1],
        (rows[-2][0], "another text"),
        (None, "no id"),
        (2**62, "far away"),
    ]


def documents(
    spark: SparkSession, rows: Sequence[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, with extra columns to expose name collisions."""
    return add_conflicting_columns(
        make_df(spark, "doc_id bigint, text", *rows).repartition(num_partitions)
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in :data:`CONFLICTING_COLUMNS`."""
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def write_corpus(data_dir, rows: Sequence[tuple], labels: Sequence[tuple] = ()) -> str:
    """Write ``(doc_id, text)`` rows and their quality labels as Parquet and return the directory."""
    ids, texts = ([row[column] for row in rows] for column in (0, 1))
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(["en"] * len(rows), pa.string()),
        "source": pa.array(
            [("web", "web", None)[n % 3] for n in range(len(rows))], pa.string()
        ),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    pq.write_table(pa.table(columns), f"{data_dir}/documents.parquet")
    label_columns = [
        pa.array([row[column] for row in labels], pa.int64()) for column in (0, 1)
    ]
    pq.write_table(
        pa.table(label_columns, ["doc_id", "quality"]), f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def load_reference_encoder(name: str) -> Callable[[str | None], list[int]]:
    """Return a function that encodes a whole text to token IDs with the tokenizer's native library."""
    if name.endswith(".model"):
        model = SentencePieceProcessor(model_file=resolve_tokenizer_path(name))
        return lambda text: model.encode(text or "")
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(token_ids: bytes) -> list[int]:
    """Unpack a binary value into a list of token IDs."""
    return np.frombuffer(token_ids, TOKEN_ID_DTYPE).tolist()


def brute_force_clusters(sets: dict[int, set], threshold) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component, using all-pairs Jaccard similarity."""
    clusters = {doc_id: {doc_id} for doc_id in sets}
    for (a, set_a), (b, set_b) in combinations(sets.items(), 2):
        overlap = len(set_a & set_b)
        if overlap and overlap >= threshold * (len(set_a) + len(set_b) - overlap):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return {doc_id: min(members) for doc_id, members in clusters.items()}


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
