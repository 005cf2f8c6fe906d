"""Structured Streaming jobs that keep staging and marts current as trip files arrive."""
