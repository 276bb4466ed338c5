"""Landing-area listing, file conforming and table management."""
