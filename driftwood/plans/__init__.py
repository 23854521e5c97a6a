"""End-to-end jobs: each reads files matched by a pattern, transforms, and writes."""

from driftwood.plans.daily import ledger_of_days, load_days, people_of_days
from driftwood.plans.delimited import (
    current_people,
    approx_distinct_names,
    delimited_name_counts,
    delimited_to_avro,
    delimited_to_avro_quarantine,
    heavy_hitter_names,
    name_case_variants,
    people_history,
    quarantine_bad_lines,
    quarantine_lines,
    sample_people,
    valid_people,
    validate_delimited_files,
)
from driftwood.plans.exports import bad_lines, compressed_xml_to_avro, delimited_losses, export_ledger, read_exports, sound_people, xml_conversion_losses
from driftwood.plans.notices import arrival_delays, dedupe_file_arrivals, storage_options, unannounced_files
from driftwood.plans.people import all_people_to_avro, name_counts_all_sources
from driftwood.plans.text_files import (
    copy_text_files,
    file_length_units,
    file_lengths,
    folder_length_totals,
    forced_gzip_lines,
    note_length_quantiles,
    read_files_across_regions,
    read_listed_text,
    read_note_lines,
    repeated_file_contents,
    scan_text_files,
    text_files_to_avro,
    unreadable_files,
    zip_archives,
    word_counts,
)
from driftwood.plans.xml_records import (
    age_value_counts,
    read_xml_records,
    scan_xml,
    xml_name_counts,
    xml_to_avro,
    xml_to_delimited,
    xml_validation_report,
)

__all__ = [
    "age_value_counts",
    "all_people_to_avro",
    "approx_distinct_names",
    "arrival_delays",
    "bad_lines",
    "compressed_xml_to_avro",
    "copy_text_files",
    "current_people",
    "dedupe_file_arrivals",
    "delimited_losses",
    "delimited_name_counts",
    "delimited_to_avro",
    "delimited_to_avro_quarantine",
    "export_ledger",
    "file_length_units",
    "file_lengths",
    "folder_length_totals",
    "forced_gzip_lines",
    "heavy_hitter_names",
    "ledger_of_days",
    "load_days",
    "name_case_variants",
    "name_counts_all_sources",
    "note_length_quantiles",
    "people_history",
    "people_of_days",
    "quarantine_bad_lines",
    "quarantine_lines",
    "read_exports",
    "read_files_across_regions",
    "read_listed_text",
    "read_note_lines",
    "read_xml_records",
    "repeated_file_contents",
    "sample_people",
    "scan_text_files",
    "scan_xml",
    "sound_people",
    "storage_options",
    "text_files_to_avro",
    "unannounced_files",
    "unreadable_files",
    "valid_people",
    "validate_delimited_files",
    "word_counts",
    "xml_conversion_losses",
    "xml_name_counts",
    "xml_to_avro",
    "xml_to_delimited",
    "xml_validation_report",
]
