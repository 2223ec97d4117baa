"""LLM training data preparation: text extraction, filtering, deduplication and mixing."""

from footfall.session import register_module_by_value

register_module_by_value(__name__)
