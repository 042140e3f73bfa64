"""A sentence made up for the tests."""

SENTENCE = "the quick brown fox jumps over the lazy dog while seven wizards box with five liquor jugs near a quiet river bank"
