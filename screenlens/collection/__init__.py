"""Extract people, profiles, credits and reviews from captured pages, driven by a work list."""
