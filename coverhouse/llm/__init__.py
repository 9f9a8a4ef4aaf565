"""Text corpus preprocessing for language model training.

Document operators read `doc_id` and `text`, ignore other columns and treat null text as empty.
They process texts of any length without truncation and return an empty result for empty input.
Each module documents how it handles ties and null or duplicate ids.

Nothing else in the library depends on this package.
"""
