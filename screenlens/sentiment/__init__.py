"""Lexicon- and rule-based sentiment scoring for reviews, and reports derived from those scores."""
