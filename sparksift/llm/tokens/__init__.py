"""Encode, decode and count tokens with a pretrained byte-pair encoding (BPE) vocabulary."""
