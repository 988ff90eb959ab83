"""Typed content parts of a chat turn, and the visitor that renders them with a chat template.

Text is escaped so that it contains no control strings. Images, audio and documents are rendered as
placeholders, which a model's encoder later expands into a known number of tokens.
"""

import math
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Protocol

from growthmill.runtime import register_module_by_value

_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_MAX_AUDIO_SECONDS = 1e9

register_module_by_value(__name__)


class PartVisitor(Protocol):
    """Visitor interface with one method per content part type."""

    def visit_text(self, part: "Text") -> None: ...
    def visit_image(self, part: "Image") -> None: ...
    def visit_audio(self, part: "Audio") -> None: ...
    def visit_document(self, part: "Document") -> None: ...


class Text(NamedTuple):
    """A text part of a turn."""

    text: str | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_text(self)


class Image(NamedTuple):
    """An image attachment, with its dimensions in pixels."""

    uri: str | None
    width: int | None
    height: int | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_image(self)


class Audio(NamedTuple):
    """An audio attachment."""

    uri: str | None
    seconds: float | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_audio(self)


class Document(NamedTuple):
    """A file attachment other than an image or audio."""

    uri: str | None
    pages: int | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_document(self)


Part = Text | Image | Audio | Document

_PART_TYPES = {None: Text, "text": Text, "image": Image, "audio": Audio}


def typed_part(fields: Mapping) -> Part:
    """Build a part from a record. A missing ``type`` maps to Text, an unknown one to Document."""
    part_cls = _PART_TYPES.get(fields.get("type"), Document)
    return part_cls(*map(fields.get, part_cls._fields))


@dataclass(frozen=True)
class AttachmentTokenEstimator:
    """Estimates attachment token counts. Missing or out-of-range sizes fall back to defaults."""

    patch_pixels: int = 28
    longest_side: int = 896
    tokens_per_second: int = 25
    assumed_seconds: int = 30
    tokens_per_page: int = 256

    def of_image(self, image: Image) -> int:
        """Count one token per patch, after downscaling the image to fit ``longest_side``."""
        sides = [
            max(side or 0, 0) or self.longest_side
            for side in (image.width, image.height)
        ]
        divisor = self.patch_pixels * max(*sides, self.longest_side)
        return math.prod(-(-side * self.longest_side // divisor) for side in sides)

    def of_audio(self, audio: Audio) -> int:
        """Count one token per audio frame, rounding up."""
        has_valid_duration = 0 < (audio.seconds or 0) <= _MAX_AUDIO_SECONDS
        seconds = audio.seconds if has_valid_duration else self.assumed_seconds
        return math.ceil(seconds * self.tokens_per_second)

    def of_document(self, document: Document) -> int:
        """Count a fixed number of tokens per page, with a minimum of one page."""
        return max(document.pages or 1, 1) * self.tokens_per_page


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``turn_start``, its role, ``body_start``, its content and ``turn_end``.

    Each marker is meant to be one special token. Roles and texts are escaped by doubling
    backslashes and inserting one after the first character of every marker and ``reserved`` string.
    This is reversible, and prevents a tokenizer from matching control strings in the content.
    """

    turn_start: str = "<turn>"
    body_start: str = "<says>"
    turn_end: str = "</turn>"
    image: str = "<image>"
    audio: str = "<audio>"
    document: str = "<document>"
    # End-of-text and start-of-turn markers used by other common formats.
    reserved: tuple[str, ...] = (
        "<|endoftext|>",
        "### System:",
        "### User:",
        "### Assistant:",
    )

    def __post_init__(self):
        markers = self.markers
        if any(
            len(control) < 2 or "\\" in control
            for control in (*markers, *self.reserved)
        ):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        # Reject markers that could be ambiguous when adjacent to text or another marker.
        for marker in markers:
            is_prefix = sum(other.startswith(marker) for other in markers) > 1
            if is_prefix or any(marker[0] in other[1:] for other in markers):
                raise ValueError(
                    f"{marker!r} starts another marker, or could start inside one"
                )

    @property
    def placeholders(self) -> tuple[str, ...]:
        """The placeholder markers for attachments."""
        return self.image, self.audio, self.document

    @property
    def markers(self) -> tuple[str, ...]:
        """All markers that the template emits."""
        return self.turn_start, self.body_start, self.turn_end, *self.placeholders

    @cached_property
    def _needs_escape(self) -> re.Pattern:
        controls = (*self.markers, *self.reserved)
        patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in controls
        )
        return re.compile("|".join([r"\\", *patterns]))

    def escape(self, text: str) -> str:
        """Escape all control strings and backslashes in the text."""
        return self._needs_escape.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        """Restore the original text by reversing ``escape``."""
        return _ESCAPED.sub(r"\1", text)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a chat into one (role, text) pair per complete turn, dropping placeholders."""
        placeholder_re = re.compile("|".join(map(re.escape, self.placeholders)))
        turns = []
        for turn in formatted.split(self.turn_end)[:-1]:
            role, _, body = turn.removeprefix(self.turn_start).partition(
                self.body_start
            )
            turns.append(
                (self.unescape(role), self.unescape(placeholder_re.sub("", body)))
            )
        return turns


@dataclass(frozen=True)
class ChatFormat:
    """Configuration for the chat template, attachment token estimates and loss masking.

    The loss includes text from the ``learnt_roles`` and, if ``learn_turn_end`` is set, their
    end-of-turn markers. Placeholders are always excluded.
    """

    template: ChatTemplate = ChatTemplate()
    expansion: AttachmentTokenEstimator = AttachmentTokenEstimator()
    learnt_roles: tuple[str, ...] = ("assistant",)
    learn_turn_end: bool = False


class _OutputChunk(NamedTuple):
    """A chunk of rendered output. ``n_tokens`` is None for text, which is tokenized later."""

    text: str
    n_tokens: int | None
    is_learnt: bool = False
    attachment: dict | None = None


class ChatFlattener:
    """A visitor that concatenates the turns of one chat into a single formatted text."""

    def __init__(self, chat_format: ChatFormat):
        self._format = chat_format
        self._template = chat_format.template
        self._pieces: list[_OutputChunk] = []
        self._unwritten: list[str] = []
        self._turn, self._is_learnt = None, False

    def add_turn(self, turn: int | None, role: str, parts: Iterable[Part]) -> None:
        """Append a turn."""
        self._turn, self._is_learnt = turn, role in self._format.learnt_roles
        self._pieces += [
            _OutputChunk(self._template.turn_start, 1),
            _OutputChunk(self._template.escape(role), None),
            _OutputChunk(self._template.body_start, 1),
        ]
        for part in parts:
            part.accept(self)
        self._write_text()
        include_in_loss = self._is_learnt and self._format.learn_turn_end
        self._pieces.append(_OutputChunk(self._template.turn_end, 1, include_in_loss))

    def visit_text(self, part: Text) -> None:
        self._unwritten.append(part.text or "")

    def visit_image(self, part: Image) -> None:
        self._attach(
            "image",
            self._template.image,
            part.uri,
            self._format.expansion.of_image(part),
        )

    def visit_audio(self, part: Audio) -> None:
        self._attach(
            "audio",
            self._template.audio,
            part.uri,
            self._format.expansion.of_audio(part),
        )

    def visit_document(self, part: Document) -> None:
        n_tokens = self._format.expansion.of_document(part)
        self._attach("document", self._template.document, part.uri, n_tokens)

    def texts(self) -> list[str]:
        """Return the text chunks between markers, whose token counts ``result`` requires."""
        return [chunk.text for chunk in self._pieces if chunk.n_tokens is None]

    def stretches(self) -> list[tuple[str, bool]]:
        """Return a (text, loss flag) pair for every marker and text chunk, in order."""
        return [(chunk.text, chunk.is_learnt) for chunk in self._pieces]

    def result(self, token_counts: Iterator[int]) -> dict:
        """Return the formatted text with its loss spans, attachments and expanded token count."""
        loss_spans = []
        attachments = []
        start = 0
        n_tokens = 0
        for text, n_chunk_tokens, include_in_loss, attachment in self._pieces:
            if include_in_loss:
                loss_spans.append((start, start + len(text)))
            if attachment:
                position = {
                    "start": start,
                    "token_start": n_tokens,
                    "n_tokens": n_chunk_tokens,
                }
                attachments.append(attachment | position)
            start += len(text)
            n_tokens += next(token_counts) if n_chunk_tokens is None else n_chunk_tokens
        return {
            "formatted": "".join(chunk.text for chunk in self._pieces),
            "loss_spans": loss_spans,
            "attachments": attachments,
            "n_tokens": n_tokens,
        }

    def _write_text(self) -> None:
        """Flush buffered text parts, escaping them together because a marker may span parts."""
        if text := "".join(self._unwritten):
            self._pieces.append(
                _OutputChunk(self._template.escape(text), None, self._is_learnt)
            )
        self._unwritten.clear()

    def _attach(
        self, part_type: str, placeholder: str, uri: str | None, n_tokens: int
    ) -> None:
        self._write_text()
        reference = {"turn": self._turn, "type": part_type, "uri": uri}
        self._pieces.append(_OutputChunk(placeholder, n_tokens, attachment=reference))
