"""Tests for the training-data operators. All texts, chats and pages here are synthetic."""
