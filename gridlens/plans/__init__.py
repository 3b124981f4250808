"""The report's stages and the analyses built on them, as DataFrame → DataFrame plans."""
