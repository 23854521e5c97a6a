"""Readers: file listing, whole files, lines, XML records, archives, storage."""

from driftwood.sources.archives import decompress, decompress_contents, read_listed_files, stored_sizes
from driftwood.sources.files import files_of, match_files, read_files, read_lines
from driftwood.sources.listing import list_in_tasks
from driftwood.sources.storage import apply_s3a_options, fs_uri, s3a_options, storage_options_by_file
from driftwood.sources.xml import inspect_xml, read_xml, record_fields

__all__ = [
    "apply_s3a_options",
    "decompress",
    "decompress_contents",
    "files_of",
    "fs_uri",
    "inspect_xml",
    "list_in_tasks",
    "match_files",
    "read_files",
    "read_lines",
    "read_listed_files",
    "read_xml",
    "record_fields",
    "s3a_options",
    "storage_options_by_file",
    "stored_sizes",
]
