"""Distributed operators over applicant, history, request and log tables."""
