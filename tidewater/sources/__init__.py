"""Readers, parsers and writers: ride logs, trip exports, car telemetry, mbox and delimited mail, text files."""
