"""Small test datasets. The malformed lines, invalid queries and edge-case texts are synthetic."""

import random
import uuid
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from phrasewell import TextIndex, tokenize_files
from phrasewell.sources import tables

# Ten single-line documents, small enough to compute weights and rankings by hand.
VERSES = {
    "1.txt": "antony brutus caeser cleopatra mercy worser",
    "2.txt": "antony brutus caeser calpurnia ",
    "3.txt": "mercy worser",
    "4.txt": "brutus caeser mercy worser",
    "5.txt": "caeser mercy worser",
    "6.txt": "antony caeser mercy ",
    "7.txt": "angels fools fear in rush to tread where",
    "8.txt": "angels fools fear in rush to tread where",
    "9.txt": "angels fools in rush to tread where",
    "10.txt": "fools fear in rush to tread where",
}

# Repeated terms, mixed case, punctuation, documents with no tokens, and a term shared by all the others.
EDGE_CASES = {
    "1.txt": "Go, go GO! stop",
    "2.txt": "stop.\ngo Größe",
    "3.txt": "stop",
    "4.txt": "?!",
    "5.txt": "",
    "6.txt": None,
    "10.txt": "don't stop foo_bar 3.14",
}

START_TIME = datetime(2025, 3, 1, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
    "array<double>": pa.list_(pa.float64()),
}


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from `START_TIME`."""
    return START_TIME + timedelta(**offset)


def create_arrow_table(schema: str, rows) -> pa.Table:
    columns = [column.split() for column in schema.split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in columns]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows))


def create_documents_df(spark: SparkSession, texts: dict[str, str | None]) -> DataFrame:
    return tokenize_files(
        create_df(spark, "file_name string, file_text string", texts.items())
    )


def create_text_index(spark: SparkSession, texts: dict[str, str | None]) -> TextIndex:
    return TextIndex(create_documents_df(spark, texts))


def create_queries_df(spark: SparkSession, texts) -> DataFrame:
    return create_df(spark, "query_text string", [(text,) for text in texts])


def write_text_files(folder: Path, texts: dict[str, str | None]) -> str:
    """Write each text to a UTF-8 file named by its key and return the folder path."""
    for name, text in texts.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes((text or "").encode())
    return str(folder)


def read_text(folder) -> str:
    """Read and concatenate the part files of a text output in file name order."""
    return "".join(
        part.read_bytes().decode() for part in sorted(Path(folder).glob("part-*"))
    )


def append_stream_file(folder: Path, table: tables.Table, rows) -> None:
    """Add one Parquet file to a streaming source directory."""
    folder.mkdir(exist_ok=True)
    pq.write_table(
        create_arrow_table(table.schema, rows), folder / f"{uuid.uuid4().hex}.parquet"
    )


def write_tables(folder: Path, rows_by_table: dict[tables.Table, list[tuple]]) -> str:
    for table, rows in rows_by_table.items():
        pq.write_table(
            create_arrow_table(table.schema, rows), folder / f"{table.name}.parquet"
        )
    return str(folder)


_WORDS = "ka ve of the in om ab abb abc bab b größe ｚｅ 𠀀𠀁 𠀀 x_1 7 ½ longerthanthetermcolumn".split()
_SEPARATORS = [" ", " ", ", ", ".\r\n", "-", "\u00a0"]
_FOOTER = "all of the rights in the text stay with the one who wrote it down"
_EDGE_CASE_FILE_NAMES = [
    "07.txt",
    "doc7.txt",
    "7.txt.txt",
    "notes.txt",
    "a b+c%20.txt",
    "1234567890123456789.txt",
]
_UNUSUAL_FILE_NAMES = ["7.md", "7.TXT", "old/7.txt", "7.txt.bak"]
_MALFORMED_QUERIES = [
    *[
        None,
        "",
        " \t\u00a0\x1c",
        "exit",
        '"ka',
        "“ka”",
        '""',
        '" " AND "ka"',
        '"ka" AND ""',
    ],
    *[
        '"ka" ""',
        'AND NOT "ka"',
        '"ka" AND',
        '"ka\nve" "om"',
        '"BRAND" "ka"',
        '"ka,"',
        '"zz"',
    ],
    *[
        '"ka" AND  NOT "ve"',
        '"ka"AND"ve"',
        '"ka" ANDNOT "ve"',
        '"ka" and "ve"',
        '"ul"',
        '"*"',
    ],
    *[
        '"ka" AND "ve" AND ""',
        '"ka" AND "ve" AND "zz"',
        '"ka" AND NOT "ka"',
        '"ul ul"',
        '"a**"',
    ],
    *[
        '"zz" OR "om" AND\nNOT "ka"',
        '"ab* ka"',
        '"ka a*"',
        '"abb* b*"',
        '"𠀀*"',
        '"aab abbb c 𠀁"',
    ],
]
_MALFORMED_INDEX_LINES = [
    *[None, "", "ka", "ka doc1:", "ka doc1: 0", "ka doc1: 01", "ka doc1: 1234567890"],
    *["k-a doc1: 1", "ka  doc1: 1", "ka doc1: 1,2"],
    *[
        "ka doc1: 1 ",
        "ka doc1: 1\n",
        "ka doc1: 1;",
        "ka doc1: 1ve doc1: 2",
        "ka docx: 1",
    ],
]


def generate_random_text(rng: random.Random, n_words: int, words=_WORDS) -> str:
    """Sample words from a Zipf distribution so that phrases of the most frequent words recur."""
    return " ".join(
        rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=n_words)
    )


def generate_edge_case_tables() -> dict[tables.Table, list[tuple]]:
    """Generate all input tables with nulls, duplicates, ties, late-arriving rows and boundary values."""
    rng = random.Random(7)

    def generate_document() -> str:
        words = generate_random_text(rng, rng.randint(1, 25)).split()
        punctuated = "".join(word + rng.choice(_SEPARATORS) for word in words)
        return rng.choice([str, str.title])(f"{punctuated}ul") + rng.choice(
            ["", "", f" {_FOOTER}"]
        )

    def generate_query() -> str:
        text = f'"{generate_random_text(rng, rng.randint(1, 3))}"'
        for _ in range(rng.choice([0, 1, 1, 2, 3])):
            operator = rng.choice(["AND", "AND NOT", "OR"])
            text += f' {operator} "{generate_random_text(rng, rng.randint(1, 2))}"'
        return text

    def maybe_null(value):
        return None if rng.random() < 0.1 else value

    names = (
        [f"{number}.txt" for number in range(1, 44)]
        + _EDGE_CASE_FILE_NAMES
        + _UNUSUAL_FILE_NAMES
    )
    texts = [
        None,
        "",
        "?!",
        "ul",
        "UL ul",
        "ul",
        *[generate_document()] * 4,
        "solitary ul",
    ]
    texts += [generate_document() for _ in names[len(texts) :]]
    month_boundaries = [
        at(days=-59),
        at(days=-59, microseconds=-1),
        at(hours=-3),
        at(days=-400),
    ]
    collections = ["a", "a", "A", "b", None]
    files = [
        (
            name,
            "alone" if name == "9.txt" else rng.choice(collections),
            text,
            modified_at,
        )
        for name, text in zip(names, texts)
        for modified_at in [maybe_null(rng.choice(month_boundaries))]
    ]

    changes = []
    for change_id in range(1, 61):
        kind = rng.choice(["put", "put", "put", "delete", "touch"])
        name = rng.choice([*names[5:12], *_UNUSUAL_FILE_NAMES, "new.txt", "100.txt"])
        text = maybe_null(f"zz {generate_document()}") if kind == "put" else None
        changed_at = at(days=rng.randint(0, 9))
        changes.append(
            (change_id, name, kind, text, changed_at, at(days=10, minutes=change_id))
        )

    queries = _MALFORMED_QUERIES + [generate_query() for _ in range(70)]
    query_log = []
    for query_id, text in enumerate(queries + rng.choices(queries, k=150)):
        event_time = at(
            minutes=10 * rng.randint(0, 120), microseconds=rng.choice([0, 0, 1])
        )
        logged_at = event_time + timedelta(minutes=rng.choice([0, 10, 11, 3000]))
        query_log.append(
            (
                query_id,
                maybe_null(rng.randint(1, 5)),
                text,
                maybe_null(event_time),
                logged_at,
            )
        )

    lines = [(rng.randint(1, 4), line) for line in _MALFORMED_INDEX_LINES]
    for _ in range(90):
        labels = rng.sample(
            ["doc1", "doc2", "doc02", "doc10", "doc11", "doc3"], rng.randint(1, 3)
        )
        postings = [
            f"{label}: {rng.randint(1, 12)}, {rng.randint(1, 12)}" for label in labels
        ]
        segment_id = rng.randint(1, 2 if "doc3" in labels else 3)
        lines.append(
            (segment_id, f"{generate_random_text(rng, 1)} {'; '.join(postings)}")
        )

    topics = [
        (topic_id, text, topic_id % 4 == 0) for topic_id, text in enumerate(queries)
    ]
    judgments = [
        (
            rng.randint(0, 90),
            rng.choice([*names, "gone.txt"]),
            maybe_null(rng.randint(-1, 4)),
        )
        for _ in range(1500)
    ]
    subjects = [
        (name, maybe_null(rng.choice("xyz")), rng.random() < 0.25)
        for name in names[::2]
    ]
    return {
        tables.CORPUS_FILES: files,
        tables.FILE_CHANGES: changes + changes[::7],
        tables.ARCHIVE_LINES: lines + lines[::9],
        tables.QUERY_LOG: query_log + query_log[::11],
        tables.SAVED_SEARCHES: list(enumerate(queries + queries[-3:])),
        tables.TEST_TOPICS: topics,
        tables.JUDGMENTS: judgments,
        tables.FILE_SUBJECTS: [*subjects, ("gone.txt", "unseen", False)],
        tables.EDITED_PASSAGES: [
            (number, text, None) for number, text in enumerate(texts)
        ],
        tables.DOCUMENTS: [(number - 5, text) for number, text in enumerate(texts)],
    }
