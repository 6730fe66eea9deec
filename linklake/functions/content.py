"""Column expressions for the binary content of files and pages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ZIP_MAGIC = b"PK"
HTML_TYPE = "text/html"

# File signatures, as regexes over bytes decoded as ISO-8859-1. A ZIP file starts with a local file
# header, an end of central directory record (if empty), or a split archive marker. HTML may have
# a byte order mark, an XML declaration and comments before its first tag.
_SIGNATURES = {
    "zip": r"PK(\x03\x04|\x05\x06|\x07\x08)",
    "pdf": "%PDF-",
    "gzip": r"\x1F\x8B",
    "html": r"(?is)(\xEF\xBB\xBF)?(?>\s+|<\?xml.*?>|<!--.*?-->)*+"
    r"<(!doctype\s+html|html|head|body)\b",
}
# Expected file type for each extension. Plain text has no signature, so it maps to `other`.
_FILE_TYPES_BY_EXTENSION = {
    "csv": "other",
    "docx": "zip",
    "gz": "gzip",
    "htm": "html",
    "html": "html",
    "pdf": "pdf",
    "txt": "other",
    "xlsx": "zip",
    "zip": "zip",
}


def byte_length(content: Column) -> Column:
    """Return the size of the content in bytes."""
    return F.length(content).cast("bigint")


def sha256(content: Column) -> Column:
    """Return the lowercase hex SHA-256, which jobs compare and shuffle instead of the content."""
    return F.sha2(content, 256)


def looks_like_zip(content: Column) -> Column:
    """Return whether the content starts with the ZIP magic bytes."""
    return F.substring(content, 1, len(ZIP_MAGIC)) == F.lit(ZIP_MAGIC)


def detect_file_type(content: Column) -> Column:
    """Detect the file type by signature: `zip`, `pdf`, `gzip`, `html`, `empty` or `other`."""
    file_type = F.when(F.length(content) == 0, "empty")
    for type_name, signature in _SIGNATURES.items():
        header = content if type_name == "html" else F.substring(content, 1, 8)
        file_type = file_type.when(
            F.decode(header, "ISO-8859-1").rlike(f"^{signature}"), type_name
        )
    return file_type.otherwise("other")


def file_type_from_extension(file_name: Column) -> Column:
    """Return the expected `detect_file_type` value for the extension, or null if unknown."""
    extension = F.lower(F.regexp_extract(file_name, r"\.([A-Za-z]+)\z", 1))
    type_map = F.create_map(
        [F.lit(value) for pair in _FILE_TYPES_BY_EXTENSION.items() for value in pair]
    )
    return F.try_element_at(type_map, extension)


def is_html(content_type: Column) -> Column:
    """Return whether the response's content type is HTML."""
    return content_type.rlike(f"(?i)^{HTML_TYPE}")


def decode_page(body: Column, content_type: Column) -> Column:
    """Decode a body as ISO-8859-1 if declared, otherwise as UTF-8 with U+FFFD for invalid bytes."""
    is_latin1 = content_type.rlike("(?i)charset=iso-8859-1")
    return F.when(is_latin1, F.decode(body, "ISO-8859-1")).otherwise(
        F.make_valid_utf8(body.cast("string"))
    )
