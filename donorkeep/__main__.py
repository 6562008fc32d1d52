from donorkeep.cli import main

main()
