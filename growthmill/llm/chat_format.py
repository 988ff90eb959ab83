"""Format conversations as training text with loss masks, attachments and token counts.

Turns are grouped in a single shuffle and flattened by the visitor in ``chat_parts``. Attachments
are kept as references, so no image or audio data is read or shuffled.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import ArrayType

from growthmill.functions.documents import evaluate_once
from growthmill.llm.bpe import ByteCodec
from growthmill.llm.chat_parts import (
    ChatFormat,
    ChatFlattener,
    ChatTemplate,
    typed_part,
)
from growthmill.llm.conversations import (
    SEGMENT_TURNS,
    collect_turn_segments,
    aggregate_by_conversation,
)
from growthmill.llm.frames import limit_arrow_batches, broadcast_to_workers
from growthmill.llm.text import or_empty
from growthmill.runtime import register_module_by_value

# Schema of a content part. All fields are optional.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}

_PART_BYTES = 8 * len(PART_FIELDS)
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_ATTACHMENT_TYPE = pa.struct(
    {"turn": pa.int64(), "type": pa.string(), "uri": pa.string()}
    | dict.fromkeys(["start", "token_start", "n_tokens"], pa.int64())
)
_CHAT_TYPE = pa.struct(
    {
        "formatted": pa.string(),
        "loss_spans": pa.list_(_SPAN_TYPE),
        "attachments": pa.list_(_ATTACHMENT_TYPE),
        "n_tokens": pa.int64(),
    }
)
_TOKENS_TYPE = pa.struct(
    {"token_ids": pa.list_(pa.int32()), "loss_mask": pa.list_(pa.bool_())}
)
_TURN_TYPE = pa.struct({"role": pa.string(), "text": pa.string()})
_PARSED_CHAT_TYPE = pa.struct({"turns": pa.list_(_TURN_TYPE), "loss_text": pa.string()})

register_module_by_value(__name__)


def _normalize_parts(turns: DataFrame, col_name: str) -> Column:
    """Normalize the content column to an array of structs with all ``PART_FIELDS``."""

    def build_part(fields: dict[str, Column]) -> Column:
        def cast_field(name: str, dtype: str) -> Column:
            value = fields.get(name, lit(None)).try_cast(dtype)
            return (make_valid_utf8(value) if dtype == "string" else value).alias(name)

        return struct(*(cast_field(name, dtype) for name, dtype in PART_FIELDS.items()))

    content_type = turns.schema[col_name].dataType
    if not isinstance(content_type, ArrayType):
        return array(build_part({"text": or_empty(turns[col_name])}))
    names = content_type.elementType.names
    parts = transform(
        turns[col_name], lambda x: build_part({name: x[name] for name in names})
    )
    return coalesce(parts, array())


class _Encodings:
    """Token ids for the template markers and for each distinct text in a batch of chats."""

    def __init__(
        self,
        chats: Sequence[ChatFlattener],
        template: ChatTemplate,
        codec: ByteCodec | None,
    ):
        self._chats = chats
        self._texts = [text for chat in chats for text in chat.texts()]
        distinct = dict.fromkeys(self._texts)
        dtype = _TOKENS_TYPE["token_ids"].type
        if codec is None:
            encoded, vocab_size = (
                pa.array([list(text.encode()) for text in distinct], dtype),
                256,
            )
        else:
            encoded, vocab_size = codec.encode_batch(distinct), codec.n_ids
        special_ids = pa.array(
            [[vocab_size + i] for i in range(len(template.markers))], dtype
        )
        self._ids = pa.concat_arrays([encoded, special_ids])
        # Texts are escaped, so they cannot collide with a marker.
        self._places = {
            text: i for i, text in enumerate([*distinct, *template.markers])
        }

    def counts(self) -> Iterator[int]:
        """Return the token count of each text in each chat."""
        lengths = self._ids.value_lengths().to_pylist()
        return (lengths[self._places[text]] for text in self._texts)

    def tokens(self) -> list[pa.ListArray]:
        """Return the token ids and the per-token loss mask of each chat."""
        chunks_by_chat = [chat.stretches() for chat in self._chats]
        texts, loss_flags = zip(
            *(chunk for chunks in chunks_by_chat for chunk in chunks)
        )
        ids = self._ids.take([self._places[text] for text in texts])
        offsets = ids.offsets.take(np.cumsum([0, *map(len, chunks_by_chat)]))
        loss_mask = np.repeat(loss_flags, ids.value_lengths())
        return [
            pa.ListArray.from_arrays(offsets, values)
            for values in (ids.values, loss_mask)
        ]


def _flatten_turns(turns: Sequence[dict], chat_format: ChatFormat) -> ChatFlattener:
    flattener = ChatFlattener(chat_format)
    for turn in turns:
        flattener.add_turn(turn["turn"], turn["role"], map(typed_part, turn["parts"]))
    return flattener


def format_chats(
    turns: DataFrame,
    content_col: str = "text",
    chat_format: ChatFormat = ChatFormat(),
    codec: ByteCodec | None = None,
    segment_turns: int = SEGMENT_TURNS,
    with_tokens: bool = False,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and content as chats, ordered by ``turn``.

    ``content_col`` holds text, or an array of parts with any of the ``PART_FIELDS``, whose
    ``type`` is text, image, audio or document.

    Returns one row per ``conv_id`` and ``segment``. Only very long conversations are split into
    multiple segments, at turn boundaries. ``formatted`` is the rendered text, and ``loss_spans``
    are the code point ranges to train on (``end`` is exclusive). ``attachments`` lists each
    placeholder's reference, offsets and token count, in order. ``n_tokens`` is the length after
    placeholder expansion. Other markers count as one token each, and text is tokenized with
    ``codec``, or as one token per byte if no codec is given.

    ``with_tokens`` adds the training inputs: ``token_ids`` and a per-token ``loss_mask``. Template
    markers are assigned consecutive ids after the codec's vocabulary. Each placeholder remains a
    single token, for the model's encoder to expand.

    Null ids are grouped into one conversation. Null turn numbers sort first, ties are broken by
    role and content, and duplicate rows are kept. Null roles, texts, parts and arrays are treated
    as empty, and empty text has no span. Text is never truncated; invalid UTF-8 bytes become the
    replacement character. Other columns are ignored, and empty input produces empty output.
    """
    limit_arrow_batches(turns.sparkSession)
    broadcast_codec = broadcast_to_workers(turns.sparkSession, codec)
    fields = [*_CHAT_TYPE, *_TOKENS_TYPE] if with_tokens else [*_CHAT_TYPE]

    @arrow_udf(from_arrow_type(pa.struct(fields)))
    def flatten(segments: pa.Array) -> pa.Array:
        chats = [
            _flatten_turns(segment, chat_format) for segment in segments.to_pylist()
        ]
        encodings = _Encodings(chats, chat_format.template, broadcast_codec.value)
        token_counts = encodings.counts()
        columns = pa.array(
            [chat.result(token_counts) for chat in chats], _CHAT_TYPE
        ).flatten()
        if with_tokens:
            columns += encodings.tokens()
        return pa.StructArray.from_arrays(columns, fields=fields)

    def add_part_size(acc: Column, part: Column) -> Column:
        return (
            acc + _PART_BYTES + octet_length(concat_ws("", part["text"], part["uri"]))
        )

    df = turns.select(
        "conv_id",
        col("turn").cast("bigint").alias("turn"),
        make_valid_utf8(or_empty("role")).alias("role"),
        _normalize_parts(turns, content_col).alias("parts"),
    )
    size = aggregate("parts", octet_length("role").cast("bigint"), add_part_size)
    unsplit, split = collect_turn_segments(
        df, struct("turn", "role", "parts"), size, segment_turns
    )
    segments = unsplit if split is None else unsplit.unionByName(split)
    chats = segments.withColumn("chat", evaluate_once(flatten("turns")))
    return chats.select("conversation.conv_id", "segment", "is_last", "chat.*")


def parse_chats(chats: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Parse ``formatted`` and add ``turns`` and ``loss_text``, the text within the loss spans.

    Both are unescaped and exclude placeholders. Nulls are treated as empty.
    """
    limit_arrow_batches(chats.sparkSession)

    def parse_chat(formatted: str, spans: list[dict] | None) -> tuple[list, str]:
        loss_texts = (formatted[span["start"] : span["end"]] for span in spans or ())
        return template.parse(formatted), "".join(map(template.unescape, loss_texts))

    @arrow_udf(from_arrow_type(_PARSED_CHAT_TYPE))
    def parse_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(parse_chat, texts.to_pylist(), spans.to_pylist()), _PARSED_CHAT_TYPE
        )

    parsed = parse_batch(or_empty("formatted"), "loss_spans")
    return chats.withColumns({name: parsed[name] for name in _PARSED_CHAT_TYPE.names})


def chat_report(chats: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Parse formatted chats and compute counts and checksums to detect lost or mislabelled data.

    Per conversation, ``turns_sha256`` hashes every role and text, each followed by a newline, and
    ``loss_sha256`` hashes the text included in the loss.
    """
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    count_cols = {
        "n_turns": F.size("turns"),
        "loss_chars": length("loss_text"),
        "formatted_chars": length("formatted"),
        "n_attachments": F.size("attachments"),
        "n_tokens": col("n_tokens"),
    }
    hash_inputs = {
        "turns_sha256": array_join(lines, ""),
        "loss_sha256": col("loss_text"),
    }
    parsed_df = parse_chats(chats, template).withColumns(count_cols)
    return aggregate_by_conversation(parsed_df, list(count_cols), hash_inputs).select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
        "n_attachments",
        "n_tokens",
    )
