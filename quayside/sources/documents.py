"""Flatten nested report documents into rows, for tables, exports and comparisons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, NumericType, StructField, StructType

from quayside.functions.columns import named_struct

# An array with several metrics per element is flattened to one section per metric, using this prefix.
_SECTION_PREFIXES = {"by_country_opportunity": "country"}


def entries(document: DataFrame) -> DataFrame:
    """Flatten a document to ``section, label, value, ordinal``.

    Top-level metrics form the ``kpi`` section; each nested struct or array gets its own section.
    ``ordinal`` is the 1-based array position. String fields produce no rows.
    """
    return document.select(
        F.inline(_document_entries(F.struct(*document.columns), document.schema))
    )


def flatten_bundle(bundle: DataFrame) -> DataFrame:
    """Flatten a bundle of documents to ``generated_at, report, section, label, value``."""
    reports = [
        named_struct(
            report=F.lit(field.name),
            entries=_document_entries(F.col(field.name), field.dataType),
        )
        for field in bundle.schema
        if isinstance(field.dataType, StructType)
    ]
    return (
        bundle.select("generated_at", F.inline(F.array(*reports)))
        .select("generated_at", "report", F.inline("entries"))
        .drop("ordinal")
    )


def _document_entries(document: Column, schema: StructType) -> Column:
    sections = [_metric_entries("kpi", document, schema)]
    for field in schema:
        if isinstance(field.dataType, StructType):
            sections.append(
                _metric_entries(field.name, document[field.name], field.dataType)
            )
        elif isinstance(field.dataType, ArrayType):
            sections.extend(_list_entries(document[field.name], field))
    return F.concat(*sections)


def _metric_entries(section: str, struct_col: Column, schema: StructType) -> Column:
    metric_names = [
        field.name for field in schema if isinstance(field.dataType, NumericType)
    ]
    return F.array(
        *[
            _build_entry(section, F.lit(name), struct_col[name], F.lit(None))
            for name in metric_names
        ]
    )


def _list_entries(items: Column, field: StructField) -> list[Column]:
    label_field, *metric_names = field.dataType.elementType.names
    prefix = _SECTION_PREFIXES.get(field.name, field.name)

    def build_section(metric: str) -> Column:
        section = field.name if len(metric_names) == 1 else f"{prefix}_{metric}"
        return F.transform(
            items,
            lambda item, i: _build_entry(
                section, item[label_field], item[metric], i + 1
            ),
        )

    return [build_section(metric) for metric in metric_names]


def _build_entry(section: str, label: Column, value: Column, ordinal: Column) -> Column:
    return named_struct(
        section=F.lit(section),
        label=label,
        value=value.cast("double"),
        ordinal=ordinal.cast("int"),
    )
