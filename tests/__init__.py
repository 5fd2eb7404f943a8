"""Tests of the storelens reports."""
