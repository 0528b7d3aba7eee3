"""Operations that prepare text corpora and chats for language-model training."""
