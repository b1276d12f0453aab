"""Prefix trie of conversations, for finding shared prefixes and measuring the savings from deduplicating them."""
