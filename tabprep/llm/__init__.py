"""Preparation of text corpora for language-model training: tokens, chats, filters, de-duplication, packing."""
