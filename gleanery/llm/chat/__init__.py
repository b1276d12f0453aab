"""Convert conversations into training examples: templated text, token ids and a loss mask."""
