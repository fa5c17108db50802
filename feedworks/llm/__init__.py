"""Operators for preparing training text: language, quality, duplicates, personal
data, extraction, source mixing and token ids."""
