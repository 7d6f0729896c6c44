"""Readers and writers: raw payments, landed CSV lines, session shards, stored tables."""
