"""Training-text preparation: filtering, de-duplication, decontamination, mixing and chat formatting.

Each module holds one operator (a function of DataFrames) and the job that
applies it to the extracts in a folder.  Nothing outside this subpackage
depends on it.
"""
