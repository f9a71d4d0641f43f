SELECT ticker FROM symbols WHERE tracked
