"""Extract candidate PII tokens from text and build the token graph for the skip-chain CRF.

Lowercase words are assumed not to be PII unless they precede an `@` or closely follow a cue such as
"password". Node features are the token's word shape and the preceding cue words. Non-cue context
words are ignored so that spurious correlations cannot accumulate over many mentions.
"""

import math
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hazeline.llm.arrays import (
    Ragged,
    TokenizedTexts,
    lengths_to_offsets,
    build_byte_mask,
)
from hazeline.llm.pii_patterns import Span
from hazeline.llm.skip_chain import TokenGraph

LABELS = ("other", "name", "account", "secret")

# Cue words that typically precede PII, in English, German, French and Spanish.
CUES = {
    "title": "mr mrs ms dr prof herr frau mme mlle monsieur madame sr sra señor señora".split(),
    "greeting": "dear hello hallo liebe lieber bonjour hola estimado estimada".split(),
    "closing": "regards sincerely cheers grüße cordialement saludos atentamente".split(),
    "person": "name surname author patient customer attn nachname nom nombre".split(),
    "account": "account passport ssn iban konto reisepass compte passeport cuenta dni".split(),
    "secret": (
        "password passwd pwd passphrase token secret apikey api_key access_key secret_key "
        "access_token auth_token client_secret bearer passwort contraseña"
    ).split(),
    "link": "is number no nr ist nummer est numéro es número".split(),
}
SHAPES = (
    "lower",
    "title",
    "upper",
    "mixed",
    "few digits",
    "digits",
    "code",
    "long code",
)
# Patterns for the separator between two tokens; the first match takes precedence.
GAPS = {
    "space": " ",
    "hyphen": "[-'’]",
    "dot": r"\.",
    "stop": r"\. ",
    "comma": ", ",
    "comma and line": r",\s*\n\s*",
    "assignment": r"""["']? ?[:=] ?["']?""",
    "other": "(?s:.*)",
}

_CUE_CLASSES = ("none", *CUES)
_FEATURE_SHAPES = (
    (len(SHAPES),),
    (2, 2, 2),
    (len(SHAPES), len(_CUE_CLASSES), len(GAPS)),
    (len(SHAPES), len(_CUE_CLASSES)),
)
NUM_FEATURES = sum(map(math.prod, _FEATURE_SHAPES))

_IN_TOKEN = build_byte_mask(
    b for b in range(256) if b > 127 or chr(b).isalnum() or chr(b) == "_"
)
_DIGIT = build_byte_mask(b"0123456789")
_GAP_PATTERN = re.compile("|".join(f"({pattern})" for pattern in GAPS.values()))
_GAP_INDEX = {name: index for index, name in enumerate(GAPS)}
_LINKING_GAPS = [_GAP_INDEX["space"], _GAP_INDEX["assignment"]]


class Mentions:
    """Candidate PII tokens for a batch of texts, with their CRF `graph` and text offsets."""

    def __init__(self, texts: pa.Array) -> None:
        self._texts = Ragged.of_texts(texts)
        self._words = words = TokenizedTexts.of(
            self._texts, _is_token_byte(self._texts.values)
        )
        lower_vocab = pc.utf8_lower(words.vocabulary)
        shapes = _classify_word_shapes(words.vocabulary)
        self._owners = words.codes.owners
        self._cues = _classify_cues(lower_vocab)[words.codes.values]

        is_lower = shapes[words.codes.values] == SHAPES.index("lower")
        is_node = ~is_lower | self._in_telling_place()
        self._nodes = nodes = np.flatnonzero(is_node)
        gap = self._gaps_before(nodes)
        self._continues = (gap <= _GAP_INDEX["dot"]) & (np.diff(nodes, prepend=-2) == 1)
        chain = np.flatnonzero(self._continues)

        # Match tokens case-insensitively. A token that also appears as a non-candidate in the same
        # text is treated as a common word and gets no skip edges to propagate evidence along.
        word_ids = lower_vocab.dictionary_encode().indices.to_numpy()[
            words.codes.values
        ]
        word_keys = self._owners << 32 | word_ids
        common_keys = np.append(np.sort(word_keys[~is_node]), np.iinfo(np.int64).max)
        is_common = (
            common_keys[np.searchsorted(common_keys, word_keys[nodes])]
            == word_keys[nodes]
        )
        shape = shapes[words.codes.values[nodes]]
        can_propagate = ~is_common & (shape != SHAPES.index("few digits"))
        skip_edges = _build_skip_edges(word_keys[nodes], np.flatnonzero(can_propagate))

        cue = self._cues_before(1)
        earlier_cue = self._cues_before(2)
        is_linked = (cue == _CUE_CLASSES.index("link")) & np.isin(gap, _LINKING_GAPS)
        repeats_previous = (word_keys[nodes] == word_keys[nodes - 1]) & (nodes > 0)
        columns = (
            (shape,),
            (self._cues[nodes] > 0, is_common, repeats_previous),
            (shape, cue, gap * (cue > 0)),
            (shape, earlier_cue * is_linked),
        )
        offsets = lengths_to_offsets(list(map(math.prod, _FEATURE_SHAPES)))[:-1]
        features = (
            np.transpose(list(map(np.ravel_multi_index, columns, _FEATURE_SHAPES)))
            + offsets
        )
        self.graph = TokenGraph(features, (np.array([chain - 1, chain]), skip_edges))

    def labels(self, spans: Sequence[Sequence[Span]]) -> np.ndarray:
        """Convert each text's annotated spans to one label per node."""
        all_nodes = np.arange(len(self._nodes))
        labels = np.zeros(len(self._nodes), np.int64)
        for node, (row, start, _) in enumerate(self._places(all_nodes, all_nodes)):
            for kind, span_start, span_end in spans[row]:
                if span_start <= start < span_end and kind in LABELS:
                    labels[node] = LABELS.index(kind)
        return labels

    def spans(self, labels: np.ndarray) -> Iterator[tuple[int, Span]]:
        """Yield `(row, span)` for each run of adjacent nodes with the same non-zero label."""
        extends_span = self._continues & (labels == np.roll(labels, 1))
        firsts = np.flatnonzero((labels > 0) & ~extends_span)
        lasts = np.flatnonzero((labels > 0) & ~np.roll(extends_span, -1))
        for first, (row, start, end) in zip(
            firsts, self._places(firsts, lasts), strict=True
        ):
            yield row, (LABELS[labels[first]], start, end)

    def _places(self, firsts: np.ndarray, lasts: np.ndarray) -> list[list[int]]:
        """Return `[row, start, end]` for each run of nodes, with offsets in code points."""
        continuation_bytes = np.flatnonzero(self._texts.values & 0xC0 == 0x80)
        rows = self._owners[self._nodes[firsts]]
        starts = self._words.starts[self._nodes[firsts]]
        ends = self._words.ends[self._nodes[lasts]]
        offsets = np.array([self._texts.bounds[rows], starts, ends])
        text_starts, starts, ends = offsets - np.searchsorted(
            continuation_bytes, offsets
        )
        return np.transpose([rows, starts - text_starts, ends - text_starts]).tolist()

    def _in_telling_place(self) -> np.ndarray:
        next_byte = np.append(self._texts.values, np.uint8(0))[self._words.ends]
        same_text = np.diff(self._owners, prepend=-1) == 0
        before_at = next_byte == ord("@")
        before_at |= np.roll(before_at & same_text, -1) & (next_byte == ord("."))
        after_cue = np.roll(self._cues == _CUE_CLASSES.index("secret"), 1) & same_text
        return before_at | after_cue | np.roll(after_cue, 1) & same_text

    def _cues_before(self, distance: int) -> np.ndarray:
        prev_tokens = self._nodes - distance
        in_text = prev_tokens >= self._words.codes.bounds[self._owners[self._nodes]]
        return self._cues[prev_tokens.clip(0)] * in_text

    def _gaps_before(self, tokens: np.ndarray) -> np.ndarray:
        classes = np.full(len(tokens), _GAP_INDEX["other"])
        has_prev = ~np.isin(tokens, self._words.codes.bounds)
        bounds = np.stack(
            [
                self._words.ends[tokens[has_prev] - 1],
                self._words.starts[tokens[has_prev]],
            ],
            1,
        )
        gaps = Ragged(self._texts.values, bounds.ravel()).take(
            np.arange(0, bounds.size, 2)
        )
        encoded = gaps.to_texts().dictionary_encode()
        class_lookup = [
            _GAP_PATTERN.fullmatch(gap[:80]).lastindex - 1
            for gap in encoded.dictionary.to_pylist()
        ]
        classes[has_prev] = np.array(class_lookup, np.int64)[encoded.indices.to_numpy()]
        return classes


def _is_token_byte(data: np.ndarray) -> np.ndarray:
    """Flag alphanumeric, `_` and non-ASCII bytes, excluding U+0080-U+00BF and U+2000-U+2FFF."""
    in_token = _IN_TOKEN[data]
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        in_token[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = False
    return in_token


def _classify_word_shapes(vocabulary: pa.Array) -> np.ndarray:
    word_bytes = Ragged.of_texts(vocabulary)
    length = word_bytes.lengths
    num_digits = word_bytes.keep(_DIGIT[word_bytes.values]).lengths
    conditions = {
        "few digits": (num_digits == length) & (length < 6),
        "digits": num_digits == length,
        "code": (num_digits > 0) & (length < 24),
        "long code": num_digits > 0,
        "lower": pc.equal(vocabulary, pc.utf8_lower(vocabulary)),
        "title": pc.utf8_is_title(vocabulary),
        "upper": pc.utf8_is_upper(vocabulary),
    }
    shape_ids = list(map(SHAPES.index, conditions))
    shapes = np.select(
        list(map(np.asarray, conditions.values())), shape_ids, SHAPES.index("mixed")
    )
    return shapes.astype(np.int8)


def _classify_cues(lower_vocab: pa.Array) -> np.ndarray:
    classes = {
        word: _CUE_CLASSES.index(cue) for cue, words in CUES.items() for word in words
    }
    indices = pc.index_in(
        lower_vocab, pa.array(list(classes), lower_vocab.type)
    ).fill_null(len(classes))
    return np.array([*classes.values(), 0], np.int8)[indices.to_numpy()]


def _build_skip_edges(word_keys: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Build an edge from each of `nodes` to the next one with the same word key."""
    sorted_nodes = nodes[np.argsort(word_keys[nodes], kind="stable")]
    edges = np.array([sorted_nodes[:-1], sorted_nodes[1:]])
    return edges[:, word_keys[edges[0]] == word_keys[edges[1]]]
