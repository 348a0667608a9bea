"""Structured Streaming versions of the operators. Each resumes from its checkpoint on restart."""
