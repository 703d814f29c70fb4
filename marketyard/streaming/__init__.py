"""Structured Streaming jobs that keep staged and warehouse tables current as export files arrive."""
