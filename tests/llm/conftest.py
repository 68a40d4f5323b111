"""Tests of this folder use the fixtures of the parent folder."""
