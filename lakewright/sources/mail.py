"""Parse and decode raw MIME emails."""

import email
import email.policy
from collections.abc import Callable, Iterator, Mapping
from email.message import Message

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    regexp_extract,
    regexp_replace,
    split,
    substring_index,
)

AttachmentParsers = Mapping[str, Callable[[bytes], str]]

_PART_FIELDS = ("subject", "content_type", "file_name", "part_text", "error")
_ASCII_WHITESPACE = " \t\n\v\f\r"


def _decode_header(value: str | None) -> str | None:
    """Unfold a header and decode its RFC 2047 encoded words."""
    if value is None:
        return None
    unfolded = value.replace("\r", "").replace("\n", "")
    if unfolded.isascii() and "=?" not in unfolded:
        return unfolded
    return str(email.policy.default.header_factory("subject", unfolded))


def _extract_body_text(part: Message, parsers: AttachmentParsers) -> str | None:
    parser = parsers.get(part.get_content_type())
    if parser is None and part.get_content_maintype() != "text":
        return None
    content = part.get_payload(decode=True) or b""
    if parser is not None:
        text = parser(content)
    else:
        try:
            text = content.decode(part.get_content_charset() or "utf-8", "replace")
        except (LookupError, ValueError):
            text = content.decode("utf-8", "replace")
    return text.replace("\r\n", "\n").strip(_ASCII_WHITESPACE)


def _sanitize_utf8(text: str | None) -> str | None:
    return (
        text
        if text is None or text.isascii()
        else text.encode("utf-8", "replace").decode()
    )


class _RawHeaderPolicy(email.policy.Compat32):
    """Policy that returns raw header values, which is much cheaper than parsing every header."""

    def header_fetch_parse(self, name: str, value: str) -> str:
        return value


def _parse_leaf_parts(raw: bytes, parsers: AttachmentParsers) -> Iterator[tuple]:
    try:
        message = email.message_from_bytes(raw, policy=_RawHeaderPolicy())
        subject = _decode_header(message["subject"])
        leaf_parts = [part for part in message.walk() if not part.is_multipart()]
    except Exception as exc:
        yield None, "text/plain", None, None, repr(exc)
        return
    for leaf_part in leaf_parts:
        file_name = text = error = None
        try:
            text = _extract_body_text(leaf_part, parsers)
        except Exception as exc:
            error = repr(exc)
        try:
            file_name = _decode_header(leaf_part.get_filename())
        except Exception as exc:
            error = repr(exc)
        yield subject, leaf_part.get_content_type(), file_name, text, error


def mail_parts(
    raw_mail: Column | str, parsers: AttachmentParsers | None = None
) -> Column:
    """Parse a raw email into an array of its leaf MIME parts, in depth-first order.

    Text parts are decoded into ``part_text``. ``parsers`` maps additional content types, such as
    PDF or Word, to functions that extract text from bytes. Parse failures are recorded in ``error``
    and never fail the job.
    """
    parsers = dict(parsers or {})
    return_type = pa.list_(pa.struct([(name, pa.string()) for name in _PART_FIELDS]))

    def parse(raw_mails: pa.Array) -> pa.Array:
        parts = [
            (
                [
                    tuple(map(_sanitize_utf8, part))
                    for part in _parse_leaf_parts(raw, parsers)
                ]
                if raw
                else []
            )
            for raw in raw_mails.to_pylist()
        ]
        return pa.array(parts, return_type)

    fields_ddl = ", ".join(f"{name}: string" for name in _PART_FIELDS)
    return arrow_udf(parse, f"array<struct<{fields_ddl}>>")(raw_mail)


def plain_text(parts: Column) -> Column:
    """Concatenate an email's ``text/plain`` parts, separated by newlines."""
    text_parts = F.filter(parts, lambda part: part.content_type == "text/plain")
    return array_join(text_parts.part_text, "\n")


def sender_domain(raw_mail: Column) -> Column:
    """Extract the lowercase domain of the first address in the first top-level From header.

    Returns null if there is no domain.
    """
    headers = split(make_valid_utf8(raw_mail.cast("string")), r"(?:\A|\n)\r?\n", 2)[0]
    from_header = regexp_extract(headers, r"(?dim)^From:(.*+(?:\n[ \t].*+)*+)", 1)
    # Strip quoted names, comments and encoded words, which may contain commas, brackets or "@".
    cleaned_header = regexp_replace(
        from_header, r'"(?:[^"\\]++|\\.)*+"|\([^()]*+\)|=\?[^?]*+\?.\?[^?]*+\?=', ""
    )
    first_mailbox = regexp_extract(cleaned_header, r"[^,;\s][^,;]*", 0)
    address = substring_index(substring_index(first_mailbox, ">", 1), "<", -1)
    return nullif(
        lower(regexp_extract(address, r"@\s*+([^@\s]*+)[^@]*+\z", 1)), lit("")
    )
