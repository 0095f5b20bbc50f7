"""PII detection and redaction, using regexes for structured values and a sequence tagger for the rest.

The regexes match email addresses, IPv4 addresses, card numbers and international phone numbers. The tagger is a
conditional random field (CRF) over word shapes, and detects any entity kinds present in its training data.
A span has a `kind`, a `start` and an exclusive `end`, measured in code points.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetloom.llm import arrays
from fleetloom.llm.crf import LinearChainCrf, fit_crf
from fleetloom.llm.texts import TextSpans, Texts, is_alphanumeric, apply_text_kernel

PATTERN_KINDS = ("email", "ip", "card", "phone")

_EMAIL_PATTERN = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A match that fails at the start of a run also fails inside it; skipping those positions keeps the search linear.
_EMAIL_AT_BOUNDARY_PATTERN = re.compile(
    r"(?<![A-Za-z0-9._%+-])" + _EMAIL_PATTERN.pattern
)
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "by_pattern": pa.bool_(),
    }
)
_FEATURE_HASH_BITS = 21


def _find_emails(text: str) -> Iterator[re.Match]:
    pos = 0
    while match := _EMAIL_PATTERN.match(text, pos) or _EMAIL_AT_BOUNDARY_PATTERN.search(
        text, pos
    ):
        yield match
        pos = match.end()


def _is_ip_address(match: re.Match) -> bool:
    octets = [octet.lstrip("0") for octet in match[0].split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(match: re.Match) -> bool:
    digits = [int(character) for character in reversed(match[0]) if character.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(match: re.Match) -> bool:
    return 9 <= sum(map(str.isdigit, match[0])) <= 15


def _find_pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Return the leftmost non-overlapping matches per kind. Invalid matches are dropped without trying a shorter match."""
    matches_by_kind = (
        _find_emails(text) if "@" in text else (),
        filter(_is_ip_address, _IP_PATTERN.finditer(text)),
        filter(_is_card_number, _CARD_PATTERN.finditer(text)),
        filter(_is_phone_number, _PHONE_PATTERN.finditer(text)),
    )
    return [
        (kind, *match.span())
        for kind, matches in zip(PATTERN_KINDS, matches_by_kind, strict=True)
        for match in matches
    ]


def _tokenize(texts: Texts) -> TextSpans:
    """Split into words and strip outer punctuation, keeping punctuation-only tokens and the opening bracket of (202) or [at]."""
    words = texts.words()
    run_starts, run_ends = arrays.find_true_runs(is_alphanumeric(texts.data))
    run_offsets = np.searchsorted(run_starts, np.append(words.starts, len(texts.data)))
    has_alnum = np.diff(run_offsets) > 0
    starts = words.starts.copy()
    ends = words.ends.copy()
    starts[has_alnum], ends[has_alnum] = (
        run_starts[run_offsets[:-1][has_alnum]],
        run_ends[run_offsets[1:][has_alnum] - 1],
    )
    prev_byte = texts.data[starts - 1]
    next_byte = texts.data[ends]
    is_enclosed = ((prev_byte == ord("(")) & (next_byte == ord(")"))) | (
        (prev_byte == ord("[")) & (next_byte == ord("]"))
    )
    starts -= is_enclosed & (ends - starts <= 4)
    return texts.spans(starts, ends)


def _build_character_classes() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables that map each byte to its character class symbol and bit flag."""
    classes = np.arange(256, dtype=np.uint8)
    flags = np.full(256, 8, np.uint8)
    for first, last, symbol in (
        ("A", "Z", "A"),
        ("a", "z", "a"),
        ("\x80", "\xff", "a"),
        ("0", "9", "0"),
    ):
        byte_range = slice(ord(first), ord(last) + 1)
        classes[byte_range], flags[byte_range] = ord(symbol), 1 << "Aa0".index(symbol)
    return classes, flags


def _extract_features(texts: Texts, tokens: TextSpans) -> Iterator[np.ndarray]:
    """Yield hashed shape and word feature slots for each token and its neighbours in the same text."""
    classes, flags = (table[texts.data] for table in _build_character_classes())
    is_run_start = arrays.group_start_mask(classes)
    run_numbers = np.cumsum(is_run_start, dtype=np.int32)
    short_shapes = TextSpans(
        classes[is_run_start],
        run_numbers[tokens.starts] - 1,
        run_numbers[tokens.ends - 1],
        tokens.bounds,
    )
    lengths = tokens.ends - tokens.starts
    n_runs = short_shapes.ends - short_shapes.starts
    class_mask = np.bitwise_or.reduceat(
        flags, np.column_stack([tokens.starts, tokens.ends]).ravel()
    )[::2]
    coarse_shapes = (
        np.minimum(lengths // 4, 6) * 8 + np.minimum(n_runs // 2, 4)
    ) * 16 + class_mask

    # Each template pairs a token feature, such as the shape "Aa-0" or "Aaaa-00", with its context window offsets.
    templates = (
        (short_shapes.hashes(), (-1, 0, 1)),
        (
            TextSpans(classes, tokens.starts, tokens.ends, tokens.bounds).hashes(),
            (-1, 0, 1),
        ),
        (coarse_shapes.astype(np.uint64), (0,)),
        (
            texts.spans(
                tokens.starts, np.minimum(tokens.ends, tokens.starts + 4)
            ).hashes(),
            (0,),
        ),
        (texts.lowered().spans(tokens.starts, tokens.ends).hashes(), (-2, -1, 0, 1)),
    )
    positions = np.arange(len(lengths))
    row_ids = arrays.offsets_to_row_ids(tokens.bounds)
    n_before = positions - tokens.bounds[row_ids]
    n_after = tokens.bounds[1:][row_ids] - positions - 1
    for template_index, (values, offsets) in enumerate(templates):
        for offset in offsets:
            shifted = (
                np.roll(values, -offset) * ((n_before >= -offset) & (n_after >= offset))
                if offset
                else values
            )
            yield arrays.hashes_to_slots(
                arrays.hash_pairs(shifted, 8 * template_index + offset + 4),
                _FEATURE_HASH_BITS,
            )


def _byte_to_char_offsets(
    texts: Texts, byte_offsets: np.ndarray, row_ids: np.ndarray
) -> np.ndarray:
    """Convert byte offsets to code point offsets relative to the start of each text."""
    continuations = np.flatnonzero(texts.data & 0xC0 == 0x80)
    text_starts = texts.bounds[row_ids]
    return (
        byte_offsets
        - text_starts
        - (
            np.searchsorted(continuations, byte_offsets)
            - np.searchsorted(continuations, text_starts)
        )
    )


@dataclass(frozen=True)
class PiiTagger:
    """A CRF tagger with BIO encoding: tag 2k + 1 begins a span of kind k, and 2k + 2 continues it."""

    kinds: tuple[str, ...]
    model: LinearChainCrf

    def spans(self, texts: Texts) -> Iterator[tuple[int, str, int, int]]:
        """Return the row, kind, start and end of each predicted span."""
        tokens = _tokenize(texts)
        tags = self.model.decode(
            self.model.scores(_extract_features(texts, tokens)), tokens.bounds
        )
        tagged = np.flatnonzero(tags)
        kind_ids = (tags[tagged] - 1) // 2
        row_ids = np.searchsorted(tokens.bounds, tagged, side="right") - 1
        is_start = arrays.group_start_mask(
            tagged - np.arange(len(tagged)), row_ids, kind_ids
        ) | (tags[tagged] % 2 == 1)
        byte_offsets = np.stack(
            [
                tokens.starts[tagged[is_start]],
                tokens.ends[tagged[np.roll(is_start, -1)]],
            ]
        )
        starts, ends = _byte_to_char_offsets(
            texts, byte_offsets, row_ids[is_start]
        ).tolist()
        return zip(
            row_ids[is_start].tolist(),
            (self.kinds[kind_id] for kind_id in kind_ids[is_start]),
            starts,
            ends,
            strict=True,
        )


def train_tagger(
    labelled: DataFrame,
    max_examples: int = 10_000,
    max_example_bytes: int = 2_000,
    epochs: int = 3,
) -> PiiTagger:
    """Train a tagger on short passages, each a `text` with all its `spans`. Null `spans` is treated as empty.

    At most `max_examples` passages are sampled by hash from those no longer than `max_example_bytes`.
    If there are no labelled spans, the tagger detects nothing.
    """
    eligible = labelled.select("text", "spans").filter(
        F.octet_length("text") <= max_example_bytes
    )
    examples = eligible.orderBy(F.xxhash64("text", "spans")).take(max_examples)
    kinds = tuple(
        sorted({span.kind for example in examples for span in example.spans or ()})
    )
    texts = Texts.of(pa.array([example.text for example in examples], pa.string()))
    tokens = _tokenize(texts)
    starts, ends = _byte_to_char_offsets(
        texts,
        np.stack([tokens.starts, tokens.ends]),
        arrays.offsets_to_row_ids(tokens.bounds),
    )
    tags = np.zeros(len(starts), np.int64)
    for example, first, stop in zip(
        examples, tokens.bounds[:-1], tokens.bounds[1:], strict=True
    ):
        for span in example.spans or ():
            token_indices = first + np.flatnonzero(
                (starts[first:stop] < span.end) & (ends[first:stop] > span.start)
            )
            tags[token_indices] = 2 * kinds.index(span.kind) + 2
            tags[token_indices[:1]] -= 1
    features = np.stack(list(_extract_features(texts, tokens)))
    return PiiTagger(
        kinds,
        fit_crf(
            features,
            tags,
            tokens.bounds,
            1 << _FEATURE_HASH_BITS,
            2 * len(kinds) + 1,
            epochs,
        ),
    )


def _find_all_spans(
    texts: Texts, tagger: PiiTagger
) -> list[list[tuple[str, int, int, bool]]]:
    spans_by_row: list[list] = [[] for _ in range(len(texts))]
    candidate_offsets = np.flatnonzero(
        (texts.data == ord("@")) | (texts.data - np.uint8(ord("0")) < 10)
    )
    for row in np.unique(
        np.searchsorted(texts.bounds, candidate_offsets, side="right") - 1
    ):
        spans_by_row[row] = [
            (*span, True)
            for span in _find_pattern_spans(
                texts.bytes_of(row).decode(errors="replace")
            )
        ]
    is_covered = np.zeros(len(texts.data), bool)
    for text_start, spans in zip(texts.bounds, spans_by_row, strict=False):
        for _, start, end, _ in spans:
            is_covered[text_start + start : text_start + end] = True
    for row, kind, start, end in sorted(tagger.spans(texts)):
        if not is_covered[texts.bounds[row] + start : texts.bounds[row] + end].all():
            spans_by_row[row].append((kind, start, end, False))
    return spans_by_row


def detect_pii_spans(tagger: PiiTagger, text: Column | str = "text") -> Column:
    """Return all PII spans in the full text, with `by_pattern` marking regex matches. Null text has no spans.

    Regex spans come first, ordered by kind as in PATTERN_KINDS and then by start. Tagger spans follow, ordered
    by kind and start, excluding any that the regex spans fully cover.
    """
    return apply_text_kernel(
        lambda texts: pa.array(_find_all_spans(texts, tagger), pa.list_(_SPAN_TYPE)),
        text,
        _SPANS_SCHEMA,
    )


def _redact_batch(texts: Texts, tagger: PiiTagger) -> pa.Array:
    results = []
    for row, spans in enumerate(_find_all_spans(texts, tagger)):
        text = texts.bytes_of(row).decode(errors="replace")
        parts = []
        pos = 0
        for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
            if start >= pos:
                parts += [text[pos:start], f"<{kind}>"]
            pos = max(pos, end)
        results.append("".join([*parts, text[pos:]]))
    return pa.array(results, pa.string())


def redact_pii(tagger: PiiTagger, text: Column | str = "text") -> Column:
    """Replace each PII span with a `<kind>` placeholder. Overlapping spans are merged, and null text is treated as empty."""
    return apply_text_kernel(partial(_redact_batch, tagger=tagger), text, "string")
