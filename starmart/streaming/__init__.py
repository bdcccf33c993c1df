"""Tables updated incrementally with Structured Streaming as files arrive in the raw zone."""
