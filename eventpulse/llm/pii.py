"""PII detection and redaction using regex candidate generation and gradient-boosted trees.

Base spans, which are identified by format alone, are always accepted. High-recall patterns generate
many additional, overlapping candidates, which the trees score on format and context features.
Candidates above the calibrated threshold for their kind are accepted in descending score order.
No shuffle is required.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when, xxhash64
from xxhash import xxh32_intdigest

from eventpulse.llm.boosting import BoostedTrees
from eventpulse.llm.calibration import fit_sigmoid, find_precision_threshold, sigmoid
from eventpulse.llm.chunks import with_chunk_columns, map_chunks, get_utf8_texts
from eventpulse.llm.pii_candidates import (
    KINDS,
    Candidate,
    find_base_spans,
    extract_features,
    find_loose_candidates,
)
from eventpulse.llm.pii_examples import generate_synthetic_examples

_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, score: double, base: boolean>>"
_CANDIDATE_BATCH_SIZE = 4_096
_MIN_EXAMPLES = 30

# A detected span: (kind, start, end, score, is_base).
Finding = tuple[str, int, int, float, bool]


@dataclass(frozen=True)
class PiiModel:
    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls,
        kinds: np.ndarray,
        features: np.ndarray,
        labels: np.ndarray,
        precision: float,
    ) -> "PiiModel":
        """Train the trees on two thirds of the candidates and calibrate on the held-out third."""
        if len(labels) < _MIN_EXAMPLES:
            raise ValueError(f"training needs at least {_MIN_EXAMPLES} candidate spans")
        held_out = np.arange(len(labels)) % 3 == 0
        trees = BoostedTrees.fit(features[~held_out], labels[~held_out])
        margins = trees.margins(features[held_out])
        kinds, labels = kinds[held_out], labels[held_out]
        slope, intercept = fit_sigmoid(margins, labels)
        scores = sigmoid(slope * margins + intercept)
        thresholds = {
            kind: find_precision_threshold(
                scores[kinds == kind], labels[kinds == kind], precision
            )
            for kind in KINDS
        }
        return cls(trees, slope, intercept, thresholds)

    def find(self, text: str) -> list[Finding]:
        """Return base spans plus accepted candidates not fully covered by higher-scoring spans."""
        findings = [(*span, 1.0, True) for span in find_base_spans(text)]
        covered = bytearray(len(text))
        for _, start, end, *_ in findings:
            covered[start:end] = b"\1" * (end - start)
        accepted = sorted(self._accepted(text), key=lambda pair: (-pair[1], pair[0]))
        for (kind, start, end), score in accepted:
            if 0 in covered[start:end]:
                covered[start:end] = b"\1" * (end - start)
                findings.append((kind, start, end, score, False))
        return sorted(
            findings, key=lambda span: (KINDS.index(span[0]), span[1], span[2])
        )

    def _accepted(self, text: str) -> Iterator[tuple[Candidate, float]]:
        candidates = find_loose_candidates(text)
        for offset in range(0, len(candidates), _CANDIDATE_BATCH_SIZE):
            batch = candidates[offset : offset + _CANDIDATE_BATCH_SIZE]
            margins = self.trees.margins(
                np.array([extract_features(text, span) for span in batch])
            )
            for span, score in zip(
                batch, sigmoid(self.slope * margins + self.intercept).tolist()
            ):
                if score > self.thresholds[span.kind]:
                    yield span, score


def train_default_model(
    num_sentences: int = 8_000, precision: float = 0.95
) -> PiiModel:
    """Train a model on synthetic sentences. The result is deterministic."""
    columns = zip(*_label_candidates(generate_synthetic_examples(num_sentences)))
    return PiiModel.fit(*map(np.array, columns), precision)


def train_pii_model(
    annotated_docs: DataFrame, max_candidates: int = 100_000, precision: float = 0.95
) -> PiiModel:
    """Train a model on `text` and its ground-truth `spans` (`kind`, `start`, `end`).

    Null `spans` are treated as empty. At most `max_candidates` candidates are sampled by hash. Each
    kind gets the lowest threshold that reaches the target `precision` on its held-out candidates.
    """

    def label_chunk(chunk: pa.RecordBatch) -> dict:
        rows = []
        for text, spans in zip(get_utf8_texts(chunk), chunk["spans"].to_pylist()):
            true_spans = [
                Candidate(span["kind"], span["start"], span["end"])
                for span in spans or ()
            ]
            sample_key_prefix = xxh32_intdigest(text) << 31
            candidates = _label_candidates(
                [(text.decode(errors="replace"), true_spans)]
            )
            rows += (
                (sample_key_prefix + index, *row)
                for index, row in enumerate(candidates)
            )
        column_names = ("lot", "kind", "features", "label")
        return {
            name: [row[index] for row in rows]
            for index, name in enumerate(column_names)
        }

    schema = "lot bigint, kind string, features array<double>, label boolean"
    candidates = map_chunks(annotated_docs.select("text", "spans"), schema, label_chunk)
    sample = (
        candidates.orderBy(xxhash64("lot"), "label").limit(max_candidates).toArrow()
    )
    arrays = (
        np.array(sample[name].to_pylist()) for name in ("kind", "features", "label")
    )
    return PiiModel.fit(*arrays, precision)


def detect_and_redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add the detected PII `spans`, and `redacted_text` with placeholders such as <EMAIL>.

    Each span has a `kind`, `start` and `end` offsets in code points, a `score` and a `base` flag.
    Spans are sorted in `KINDS` order, then by position. Overlapping spans share one placeholder.

    Only `text` is scanned, without truncation, and each input row produces one output row. Null or
    empty text has no spans and is returned unchanged. Other columns are preserved unless their
    names collide with the added columns.
    """

    def redact_chunk(chunk: pa.RecordBatch) -> dict:
        texts = [text.decode(errors="replace") for text in get_utf8_texts(chunk)]
        spans = [model.find(text) for text in texts]
        return {"spans": spans, "redacted_text": list(map(_redact, texts, spans))}

    redacted_docs = with_chunk_columns(
        docs, f"spans {_SPANS_TYPE}, redacted_text string", redact_chunk
    )
    redacted_text = when(col("text").isNotNull(), col("redacted_text"))
    return redacted_docs.withColumn("redacted_text", redacted_text)


def _label_candidates(
    examples: Iterable[tuple[str, list[Candidate]]],
) -> Iterator[tuple[str, list[float], bool]]:
    """Yield (kind, features, label) per candidate. Only exact ground-truth matches are positive."""
    for text, spans in examples:
        true_spans = set(spans)
        for candidate in find_loose_candidates(text):
            yield candidate.kind, extract_features(
                text, candidate
            ), candidate in true_spans


def _redact(text: str, spans: list[Finding]) -> str:
    parts, position = [], 0
    for kind, start, end, *_ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= position:
            parts += [text[position:start], f"<{kind.upper()}>"]
        position = max(position, end)
    return "".join([*parts, text[position:]])
