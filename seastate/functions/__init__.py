"""Column expressions shared by the operators."""

from .expressions import (
    exceeds_float32,
    limit_number,
    limit_text,
    nan_to_null,
    criterion_name,
    exceedance_file_name,
    product_name,
    class_of,
)

__all__ = [
    "exceeds_float32",
    "limit_number",
    "limit_text",
    "nan_to_null",
    "criterion_name",
    "exceedance_file_name",
    "product_name",
    "class_of",
]
